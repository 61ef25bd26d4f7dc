"""Pack tokenized documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006)."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretide.llm.batches import map_batches, map_texts, named
from featuretide.llm.token_ids import ByteLevelEncoder
from featuretide.workspace import materialize

PIECE_FIELDS = ("piece", "start", "length", "ids")
PIECES = "array<struct<piece: int, start: long, length: long, ids: binary>>"


def cut_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result only if it exceeds `capacity` tokens.

    Returns one row per piece: the `keep` columns, `piece` (zero-based), `start` (token offset in the document),
    `length`, and `ids` as little-endian uint32 values. Every piece after a document's first has `capacity` tokens.

    A null or empty text yields a single piece containing `end_id`. Duplicate rows are processed independently.
    Output columns replace `keep` columns of the same name.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(ByteLevelEncoder(tokenizer_path))
    end_id_bytes = end_id.to_bytes(4, "little")

    def split_into_pieces(ids: bytes) -> list[tuple]:
        n_tokens = len(ids) // 4
        ends = range(n_tokens % capacity or capacity, n_tokens + 1, capacity)
        spans = enumerate(zip([0, *ends], ends))
        return [
            (index, start, end - start, ids[4 * start : 4 * end])
            for index, (start, end) in spans
        ]

    def tokenize_and_split(texts: pa.Array) -> list:
        ids, bounds = encoder.value.encode(texts)
        return [
            [
                split_into_pieces(token_ids.tobytes() + end_id_bytes)
                for token_ids in np.split(ids.astype("<u4", copy=False), bounds[1:-1])
            ]
        ]

    keep = [name for name in keep if name.lower() not in PIECE_FIELDS]
    return map_texts(docs, text_col, keep, f"ids {PIECES}", tokenize_and_split).select(
        *map(named, keep), F.inline("ids")
    )


def pack_pieces(
    pieces: DataFrame, *, capacity: int = 2048, pieces_per_shard: int = 25_000
) -> DataFrame:
    """Bin-pack pieces into sequences of up to `capacity` tokens, adding each piece's `sequence_id` and `offset`.

    `pieces` must have a `length` column. Rows are hash-partitioned into shards of about `pieces_per_shard`, and each
    shard is packed independently, longest first, at a cost of about one extra sequence per shard. Sharding and
    tie-breaking use a row ID that is first materialized to shared storage, so task retries are deterministic.

    All rows are preserved, including duplicates. Both columns are null if a piece's length is null, non-positive or
    greater than `capacity`. Existing `sequence_id` and `offset` columns are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    indexed = materialize(
        pieces.select(
            F.struct("*").alias("piece"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    n_shards = max(1, math.ceil(indexed.count() / pieces_per_shard))
    row_hash = F.xxhash64("number")
    length = F.col("piece.length").cast("long")
    sharded = (
        indexed.withColumn("shard", F.pmod(row_hash, F.lit(n_shards)))
        .repartitionById(n_shards, F.col("shard").cast("int"))
        .sortWithinPartitions(length.desc(), row_hash)
        .select(
            "piece", "shard", F.when(length.between(1, capacity), length).alias("size")
        )
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = defaultdict(lambda: SumOfSquaresPacker(capacity))
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, size in zip(
                batch.column(1).to_pylist(), batch.column(2).to_pylist()
            ):
                bin_id, offset = packers[shard].place(size) if size else (None, None)
                sequence_ids.append(size and bin_id * n_shards + shard)
                offsets.append(offset)
            assignments = {
                "sequence_id": pa.array(sequence_ids, pa.int64()),
                "offset": pa.array(offsets, pa.int64()),
            }
            yield pa.record_batch({"piece": batch.column(0), **assignments})

    schema = (
        sharded.select("piece").schema.add("sequence_id", "long").add("offset", "long")
    )
    return map_batches(sharded, pack_partition, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, its `ids` concatenated in order, and its pieces' `offsets`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


class SumOfSquaresPacker:
    """Bin packer that greedily minimizes the sum of squared open-bin counts per gap (remaining capacity).

    This keeps gaps of every size available, so later items can fill bins exactly. Ties are broken by best fit.
    A new bin is opened only when an item does not fit in any open bin.
    """

    def __init__(self, capacity: int) -> None:
        self.bins = 0
        self._capacity = capacity
        self._counts = np.zeros(capacity, np.int64)
        self._bins_with_gap: dict[int, list[int]] = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin ID and the item's offset within it."""
        gaps = size + np.flatnonzero(self._counts[size:] > 0)
        if len(gaps):
            # Decrementing a bin count n lowers its square by 2n - 1; incrementing it raises the square by 2n + 1.
            cost_deltas = (2 * self._counts[gaps - size] + (gaps > size)) - (
                2 * self._counts[gaps] - 1
            )
            gap = int(gaps[cost_deltas.argmin()])
            bin_id = self._bins_with_gap[gap].pop()
            self._counts[gap] -= 1
        else:
            gap, bin_id = self._capacity, self.bins
            self.bins += 1
        if gap > size:
            self._bins_with_gap[gap - size].append(bin_id)
            self._counts[gap - size] += 1
        return bin_id, self._capacity - gap

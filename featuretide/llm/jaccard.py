"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Group documents with identical shingle sets into equivalence classes, each represented by its smallest id.
2. Generate PartEnum signatures for each class. A single shuffle finds the shared ones and prunes most documents.
3. Assign each document to the family of a pivot, a document it shares a signature with: the most representative one
   for hot signatures, otherwise the smallest id. Families of any size are split into bounded-size blocks.
4. Pair two blocks into a tile if their families share a signature, and verify each tile exactly as one unit. A set is
   shuffled once per block it is compared with, not once per pair, and candidate pairs are never materialized as rows.

When only components are needed, documents similar to their pivot are already connected and are not compared with
each other. A large group of variants of one text then takes linear work, even if they are not pairwise similar.
Pages sharing a template also skip pairwise comparison if each has too much unique text to reach the threshold. The
remaining documents are still compared with the rest of their group, in tiles distributed across all tasks.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from featuretide.llm.batches import (
    map_batches,
    map_texts,
    named,
    split_text_batches,
    whole_text,
)
from featuretide.llm.components import connected_components
from featuretide.llm.groups import aggregate_by_key, join_skewed
from featuretide.llm.partenum import PartEnum, shingle_sets
from featuretide.llm.tiles import check_tiles
from featuretide.operators.joins import broadcast_if_small
from featuretide.workspace import materialize, materialize_and_clean_up

BLOCK_SHINGLES = 2**20
BLOCK_DOCUMENTS = 1024
# A signature shared by more documents than this is hot. This affects the execution strategy, not the results.
CROWD = 32

# State of a set before tile verification: OPEN is unresolved, SETTLED is its own pivot or similar to its pivot, and
# APART is dissimilar to every other APART set.
STATES = OPEN, SETTLED, APART = range(3)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text shorter than `shingle_words` is a single
    shingle. Null texts and texts without words never match. The threshold is inclusive.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `class_id` of each row.

    `class_id` is the smallest id with an identical shingle set, and `component_id` the smallest id in the connected
    component. Rows with the same id form one node with all of their edges. A row with a null id never matches and
    gets null for both. Other columns are ignored, and empty input gives empty output.

    `docs` is scanned three times, so materialize it first if it is expensive to compute.
    """

    def compute_components() -> DataFrame:
        texts = _texts(docs, id_col, text_col)
        class_members = _assign_equivalence_classes(texts, similarity)
        pairs = _find_similar_pairs(texts, class_members, similarity, all_links=False)
        roots = connected_components(
            pairs.select("id", "other_id").union(class_members.select("id", "class_id"))
        )
        with_roots = join_skewed(
            class_members, roots.withColumnRenamed("node", "id"), "id", "left"
        )
        return with_roots.select(
            "id",
            "n_shingles",
            F.coalesce("root", "id").alias("component_id"),
            "class_id",
        )

    return materialize_and_clean_up(
        docs.sparkSession, compute_components
    ).withColumnRenamed("id", id_col)


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of equivalence classes, and each row's class. See `jaccard_components` for edge cases.

    Returns (`class_id`, `other_class_id`, `similarity`) with the smaller id first, and (id, `n_shingles`,
    `class_id`). The pair count is quadratic in the size of a near-duplicate group; `jaccard_components` avoids this.
    """
    texts = _texts(docs, id_col, text_col)
    class_members = materialize_and_clean_up(
        docs.sparkSession, lambda: _assign_equivalence_classes(texts, similarity)
    )

    def compute_pairs() -> DataFrame:
        pair_keys = F.least("id", "other_id").alias("class_id"), F.greatest(
            "id", "other_id"
        ).alias("other_class_id")
        pairs = _find_similar_pairs(
            texts, class_members, similarity, all_links=True
        ).filter("id != other_id")
        return pairs.groupBy(*pair_keys).agg(F.max("similarity").alias("similarity"))

    return materialize_and_clean_up(
        docs.sparkSession, compute_pairs
    ), class_members.withColumnRenamed("id", id_col)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the smallest id per component. Rows with a null id are always kept."""
    nodes = jaccard_components(
        _texts(docs, id_col, text_col), similarity, id_col="id"
    ).filter("id IS NOT NULL")
    is_root = F.bool_and(F.col("id") == F.col("component_id"))
    nodes = nodes.groupBy("id").agg(
        is_root.alias("is_root"), F.count("*").alias("rows")
    )
    duplicate_ids = materialize(nodes.filter("rows > 1 OR NOT is_root"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids.select(F.col("id").alias(id_col))), id_col, how
        )

    deduplicated = filter_by_ids(duplicate_ids, "left_anti")
    repeated_roots = duplicate_ids.filter("is_root")
    if not repeated_roots.isEmpty():
        root_groups = filter_by_ids(repeated_roots, "left_semi").groupBy(named(id_col))
        first_rows = root_groups.agg(
            F.min_by(F.struct(*map(named, docs.columns)), whole_text(text_col))
        ).toDF("id", "first")
        deduplicated = deduplicated.unionByName(first_rows.select("first.*"))
    return deduplicated.select(*map(named, docs.columns))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(named(id_col).alias("id"), named(text_col).alias("text"))


def _assign_equivalence_classes(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (id, n_shingles, class_id) for every row, grouping identical shingle sets into one class."""

    def compute_fingerprints(batch: pa.Array) -> list:
        sets = list(shingle_sets(batch, similarity.shingle_words))
        return [
            [len(shingles) for shingles in sets],
            [xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        ]

    sets = materialize(
        map_texts(
            texts,
            "text",
            ["id"],
            "n_shingles long, fingerprint binary",
            compute_fingerprints,
        )
    )
    classes = aggregate_by_key(
        sets.filter("n_shingles > 0"),
        "fingerprint",
        first=F.min("id"),
        rows=F.count("*"),
    )
    class_id = F.when(F.col("id").isNotNull(), F.coalesce("first", "id")).alias(
        "class_id"
    )
    class_members = join_skewed(sets, classes.filter("rows > 1"), "fingerprint", "left")
    return materialize(class_members.select("id", "n_shingles", class_id))


def _find_similar_pairs(
    texts: DataFrame,
    class_members: DataFrame,
    similarity: SimilarityConfig,
    all_links: bool,
) -> DataFrame:
    """Return similar class pairs (id, other_id): all with their similarity, or enough to preserve connectivity."""
    duplicate_ids = (
        class_members.groupBy("id")
        .agg(F.expr("every(id != class_id) AS is_copy"))
        .filter("is_copy")
        .select("id")
    )
    distinct_texts = texts.filter("id IS NOT NULL").join(
        broadcast_if_small(duplicate_ids), "id", "left_anti"
    )
    probes = _select_probe_signatures(_shared_signatures(distinct_texts, similarity))
    sets = _with_shingles(
        texts.join(broadcast_if_small(_assign_pivots(probes)), "id"), similarity
    )
    if all_links:
        set_states = sets.select(
            "id", "pivot", "n_shingles", F.lit(OPEN).alias("state")
        )
    else:
        set_states = _compare_with_pivot(sets, similarity)
    pairs = _checked(
        _plan_block_comparisons(
            probes, _mark_mutually_dissimilar(set_states, probes, sets, similarity)
        ),
        sets,
        similarity,
        all_links,
    )
    pivot_pairs = set_states.filter(F.col("state") == SETTLED).select("id", "pivot")
    return pairs if all_links else pairs.select("id", "other_id").union(pivot_pairs)


def _shared_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the (id, band, spare, signature) rows whose signature occurs more than once.

    Each batch sends at most two rows per signature to that signature's partition. The rest are already known to be
    shared and are salted by id, so that a very common signature does not skew a single task.
    """

    def generate_signatures(batches):
        scheme = PartEnum(similarity.ratio)
        for batch in split_text_batches(batches):
            sets = enumerate(
                shingle_sets(batch.column("text"), similarity.shingle_words)
            )
            entries = [
                (row, *entry)
                for row, shingles in sets
                if len(shingles)
                for entry in scheme.signatures(shingles)
            ]
            if entries:
                row_indices, bands, signatures = zip(*entries)
                repeat_per_signature = partial(
                    np.repeat, repeats=[len(hashes) for hashes in signatures]
                )
                signatures = np.concatenate(signatures).view(np.int64)
                yield pa.record_batch(
                    {
                        "signature": signatures,
                        "id": batch.column("id").take(
                            repeat_per_signature(row_indices)
                        ),
                        "band": repeat_per_signature(
                            np.array([band.number for band in bands], np.int32)
                        ),
                        "spare": repeat_per_signature(
                            np.array([band.spare for band in bands], np.int32)
                        ),
                        "known": _mask_after_first_two(signatures),
                    }
                )

    schema = f"signature long, id {_id_type(texts)}, band int, spare int, known boolean"
    rows = map_batches(
        texts.select(whole_text("text").alias("text"), "id"),
        generate_signatures,
        schema,
    )
    partition_key = F.when(F.col("known"), F.xxhash64("signature", "id")).otherwise(
        F.col("signature")
    )
    rows = rows.withColumn("place", partition_key).withColumn(
        "signature", F.when(F.col("known"), F.col("signature"))
    )
    with_counts = rows.drop("known").withColumn(
        "holders", F.count("*").over(Window.partitionBy("place"))
    )
    shared_signatures = with_counts.filter("holders > 1 OR signature IS NOT NULL")
    return materialize(
        shared_signatures.select(
            "id", "band", "spare", F.coalesce("signature", "place").alias("signature")
        )
    )


def _mask_after_first_two(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true for all but two occurrences of each value."""
    order = np.argsort(values)
    sorted_values = values[order]
    mask = np.zeros(len(values), bool)
    mask[order[2:]] = sorted_values[2:] == sorted_values[:-2]
    return mask


def _select_probe_signatures(shared_signatures: DataFrame) -> DataFrame:
    """Return each id with its shared `signatures`, excluding the `spare` most frequent ones in each band.

    Similar sets share more than `spare` signatures, so both retain their rarest shared one. Pivot selection uses
    `first_holder` (smallest id with any of them), `crowded` (the hot ones) and `support` (top per-band frequency sum).
    """
    signature_stats = aggregate_by_key(
        shared_signatures, "signature", holders=F.count("*"), first_holder=F.min("id")
    )
    with_counts = join_skewed(
        shared_signatures, signature_stats, "signature"
    ).repartition("id")
    frequency_window = Window.partitionBy("id", "band").orderBy(
        F.desc("holders"), "signature"
    )
    band_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = with_counts.withColumns(
        {
            "rank": F.row_number().over(frequency_window),
            "support": F.sum("holders").over(band_window),
        }
    )
    probes = (
        ranked.filter("rank > spare")
        .groupBy("id")
        .agg(
            F.collect_set("signature").alias("signatures"),
            F.min("first_holder").alias("first_holder"),
            F.collect_set(F.when(F.col("holders") > CROWD, F.col("signature"))).alias(
                "crowded"
            ),
            F.max("support").alias("support"),
        )
    )
    return materialize(probes)


def _assign_pivots(probes: DataFrame) -> DataFrame:
    """Assign each id a pivot: the highest-support document sharing a hot signature with it, else its `first_holder`.

    Each edit removes some common signatures from a variant, so the original text has the highest support. Its id is
    arbitrary, and using a variant as the pivot would double the distance to the other variants.
    """

    def build_candidate(support: Column, pivot_col: str) -> Column:
        return F.struct(
            support.cast("long").alias("support"), F.col(pivot_col).alias("pivot")
        ).alias("candidate")

    hot_signatures = probes.select(
        "id",
        build_candidate(F.col("support"), "id"),
        F.explode("crowded").alias("signature"),
    )
    best_per_signature = aggregate_by_key(
        hot_signatures, "signature", candidate=F.max("candidate")
    )
    candidates = join_skewed(
        hot_signatures.drop("candidate"), best_per_signature, "signature"
    ).select("id", "candidate")
    candidates = candidates.union(
        probes.select("id", build_candidate(F.lit(0), "first_holder"))
    )
    return materialize(
        candidates.groupBy("id").agg(F.max("candidate")["pivot"].alias("pivot"))
    )


def _with_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_shingles(batch: pa.Array) -> list:
        sets = [
            shingles.view(np.int64)
            for shingles in shingle_sets(batch, similarity.shingle_words)
        ]
        return [[len(shingles) for shingles in sets], sets]

    sets = map_texts(
        texts,
        "text",
        ["id", "pivot"],
        "n_shingles long, shingles array<long>",
        compute_shingles,
    )
    return materialize(sets.filter("n_shingles > 0"))


def _compare_with_pivot(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (id, pivot, n_shingles, state): SETTLED if the set is its own pivot or matches its pivot, else OPEN."""
    pivots = sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("theirs"))
    # overlap / (total_size - overlap) >= a / b is equivalent to overlap * (a + b) >= total_size * a.
    a, b = similarity.ratio.as_integer_ratio()
    overlap = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    is_similar = F.col("theirs").isNotNull() & (
        overlap * (a + b) >= (F.col("n_shingles") + F.size("theirs")) * a
    )
    compared = join_skewed(sets.filter("id != pivot"), pivots, "pivot", "left")
    compared = compared.select(
        "id",
        "pivot",
        "n_shingles",
        F.when(is_similar, SETTLED).otherwise(OPEN).alias("state"),
    )
    return materialize(
        compared.union(
            sets.filter("id = pivot").select(
                "id", "pivot", "n_shingles", F.lit(SETTLED)
            )
        )
    )


def _mark_mutually_dissimilar(
    set_states: DataFrame,
    probes: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Mark OPEN sets with hot signatures as APART if they cannot match each other. Skipped if all fit in one block.

    Similar sets differ in at most (1 - t) / (1 + t) of their combined size. A set is APART if more than that fraction
    of its shingles occurs in no other candidate, so two such sets cannot reach the threshold t. An id with multiple
    sets stays OPEN.
    """
    hot_signature_docs = probes.filter(F.size("crowded") > 0).select("id")
    is_open = F.col("state") == OPEN
    candidate_ids = materialize(
        join_skewed(hot_signature_docs, set_states.filter(is_open), "id", "left_semi")
    )
    if candidate_ids.count() <= BLOCK_DOCUMENTS:
        return set_states
    sets = sets.join(broadcast_if_small(candidate_ids), "id", "left_semi")
    shingle_groups = sets.select("id", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = shingle_groups.agg(
        F.count("*").alias("holders"), F.any_value("id").alias("id")
    ).filter("holders = 1")
    sizes = (
        sets.groupBy("id")
        .agg(F.count("*").alias("rows"), F.max("n_shingles").alias("size"))
        .filter("rows = 1")
    )
    a, b = similarity.ratio.as_integer_ratio()
    is_dissimilar = (F.col("count") * (a + b) > F.col("size") * (b - a)).alias(
        "is_apart"
    )
    flags = join_skewed(unique_shingles.groupBy("id").count(), sizes, "id").select(
        "id", is_dissimilar
    )
    state = F.when(F.col("is_apart"), APART).otherwise(F.col("state"))
    return materialize(
        join_skewed(set_states, flags, "id", "left")
        .withColumn("state", state)
        .drop("is_apart")
    )


def _plan_block_comparisons(probes: DataFrame, set_states: DataFrame) -> DataFrame:
    """Return each document's `block` and every family (`other`, with its block count) it must be compared with."""
    weight = F.greatest(
        F.least("n_shingles", F.lit(BLOCK_SHINGLES)),
        F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS),
    )
    weight_per_state = F.array(
        *(F.sum(F.when(F.col("state") == state, weight)) for state in STATES)
    )
    pivot_weights = aggregate_by_key(set_states, "pivot", loads=weight_per_state)
    family = F.struct(
        "pivot",
        "state",
        F.ceil(F.get("loads", "state") / BLOCK_SHINGLES).alias("blocks"),
    )
    families = join_skewed(set_states, pivot_weights, "pivot").select(
        "id", family.alias("family")
    )
    doc_signatures = materialize(
        join_skewed(probes.select("id", "signatures"), families, "id")
    )
    doc_signatures = doc_signatures.select(
        "id", "family", F.explode("signatures").alias("signature")
    )
    family_signatures = doc_signatures.select(
        "signature", F.col("family").alias("other")
    ).distinct()
    already_connected = (F.col("family.state") == SETTLED) & (
        F.col("family") == F.col("other")
    )
    known_dissimilar = (F.col("family.state") == APART) & (
        F.col("other.state") == APART
    )
    comparisons = join_skewed(doc_signatures, family_signatures, "signature").filter(
        ~already_connected & ~known_dissimilar
    )
    doc_block = _block_key("family", F.pmod(F.xxhash64("id"), F.col("family.blocks")))
    return comparisons.select("id", doc_block.alias("block"), "other").distinct()


def _block_key(family: str, block_index: Column) -> Column:
    return F.struct(
        F.col(f"{family}.pivot"), F.col(f"{family}.state"), block_index.alias("number")
    )


def _checked(
    visits: DataFrame, sets: DataFrame, similarity: SimilarityConfig, all_links: bool
) -> DataFrame:
    """Replicate each set to the tiles (block pairs) planned in `visits`, and return the verified similar pairs."""
    visits = visits.withColumn(
        "number",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("other.blocks") - 1)),
    )
    doc_block = F.col("block")
    other_block = _block_key("other", F.col("number"))
    tile = F.struct(
        F.least(doc_block, other_block).alias("first"),
        F.greatest(doc_block, other_block).alias("second"),
    )
    side = F.when(doc_block < other_block, 0).when(doc_block > other_block, 1)
    replicated_sets = join_skewed(
        visits.select(F.to_json(tile).alias("tile"), side.alias("side"), "id"),
        sets,
        "id",
    )
    tiles = (
        replicated_sets.select("tile", "side", "id", "shingles")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    verify_tiles = partial(check_tiles, threshold=similarity.ratio, all_links=all_links)
    return map_batches(
        tiles,
        verify_tiles,
        f"id {_id_type(sets)}, other_id {_id_type(sets)}, similarity double",
    )


def _id_type(rows: DataFrame) -> str:
    return rows.schema["id"].dataType.simpleString()

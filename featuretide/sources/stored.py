"""Parquet tables with atomic, idempotent writes, so a restarted job neither duplicates nor loses rows.

Each write goes to a new directory, `commit=<number>.<kind>.<label>.<attempt>`, and is committed only once Spark
creates its `_SUCCESS` marker. Readers therefore never see partial writes, nothing is overwritten, and a write is
skipped if its label (such as a micro-batch or a day) is already committed. Concurrent writers are not supported.

A `part` commit adds rows, `whole` supersedes all earlier commits, and `from<n>` supersedes those from n onward.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import takewhile
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from featuretide.operators.joins import broadcast_if_small, join_on
from featuretide.operators.ranking import latest_per_key
from featuretide.sources.folders import Folder

BUCKET_SIZE_SETTING = "spark.featuretide.bucketBytes"
DEFAULT_BUCKET_SIZE = 8 * 1024**2
# A commit is compacted with later ones only when their total size reaches this fraction of its size. This bounds
# write amplification: each row is rewritten a logarithmic number of times, however long the job runs.
COMPACTION_RATIO = 0.5
# Maximum number of lookup keys to push down to the Parquet reader, which skips pages that cannot contain them.
SMALL_KEY_SET_THRESHOLD = 200
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 1000,
    "parquet.dictionary.page.size": 8192,
}

_LABEL_PATTERN = r"[\w-]+"
_COMMIT_FOLDER_PATTERN = re.compile(
    rf"commit=(\d+)\.(whole|part|from\d+)\.({_LABEL_PATTERN})\.\w+"
)
_BUCKET_FOLDER_PATTERN = re.compile(r"bucket=(\d+)of(\d+)")

WriteLayout = Callable[[DataFrame], DataFrameWriter]


class Commit(NamedTuple):
    number: int
    kind: str
    label: str
    path: str

    @property
    def first(self) -> int:
        """The earliest commit number covered by this commit."""
        if self.kind == "part":
            return self.number
        return 0 if self.kind == "whole" else int(self.kind.removeprefix("from"))


class StoredTable:
    """Base class for stored tables. If `schema` is omitted, it is inferred from the written data."""

    # Compact the most recent commits when the number of active commits exceeds this threshold.
    compact_after = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema) if schema else None
        self._complete: set[str] = set()
        self._sizes: dict[str, int] = {}
        self._written_here: list[Commit] = []

    def labels(self) -> set[str]:
        """Return the labels of completed commits. Labels of compacted commits are eventually dropped."""
        return {commit.label for commit in self._commits()}

    def discard_own_writes(self) -> None:
        """Delete this instance's commits once the table is no longer needed. Commits from earlier runs are kept."""
        self._discard_all_but([])

    def _commits(self, before: str | None = None) -> list[Commit]:
        """List completed commits, oldest first, up to but excluding the one labelled `before` if it exists."""
        matches = filter(
            None,
            map(
                _COMMIT_FOLDER_PATTERN.fullmatch,
                sorted(Folder(self.spark, self.path).names()),
            ),
        )
        attempts = [
            Commit(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
        ]
        failed = {
            attempt
            for attempt in self._may_have_failed(attempts)
            if not self._has_succeeded(attempt)
        }
        completed = (attempt for attempt in attempts if attempt not in failed)
        return list(takewhile(lambda commit: commit.label != before, completed))

    def _live(self, before: str | None = None) -> list[Commit]:
        return _get_active_commits(self._commits(before))

    def _may_have_failed(self, attempts: list[Commit]) -> list[Commit]:
        return attempts

    def _has_succeeded(self, attempt: Commit) -> bool:
        if (
            attempt.path not in self._complete
            and Folder(self.spark, f"{attempt.path}/_SUCCESS").exists()
        ):
            self._complete.add(attempt.path)
        return attempt.path in self._complete

    def _write(
        self, df: DataFrame, label: str | None, kind: str, layout: WriteLayout
    ) -> DataFrame:
        """Write `df` unless `label` is already committed, and return the rows stored under that label."""
        label = label or uuid.uuid4().hex[:12]
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"label {label!r} may hold only letters, digits, '_' and '-'"
            )
        self._schema = self._schema or df.schema.toNullable()
        commits = self._commits()
        commit = next((commit for commit in commits if commit.label == label), None)
        if commit is None:
            commit_number = commits[-1].number + 1 if commits else 0
            commit_name = f"{commit_number:010d}.{kind}.{label}.{uuid.uuid4().hex[:8]}"
            commit = Commit(
                commit_number, kind, label, f"{self.path}/commit={commit_name}"
            )
            self._save(layout(df.to(self._schema)), commit.path)
            self._complete.add(commit.path)
            self._written_here.append(commit)
            if kind != "part":
                self._discard_all_but([*_get_active_commits(commits), commit])
        return self._scan([commit]).drop("commit")

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read `commits`, including a `commit` column that sorts in write order."""
        reader = self.spark.read.option("basePath", self.path)
        paths = [commit.path for commit in commits]
        if self._schema is None:
            if not paths:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return reader.parquet(*paths)
        schema = StructType(list(self._schema)).add("commit", "string")
        if not paths:
            # limit(0) marks the relation as empty, so the optimiser can eliminate joins and unions with it.
            return self.spark.createDataFrame([], schema).limit(0)
        return reader.schema(schema).parquet(*paths).select(*schema.names)

    def _size(self, commits: Sequence[Commit]) -> int:
        for path in {commit.path for commit in commits} - self._sizes.keys():
            self._sizes[path] = Folder(self.spark, path).size()
        return sum(self._sizes[commit.path] for commit in commits)

    def _due_for_merging(self, active_commits: list[Commit]) -> list[Commit]:
        """Select the most recent commits to compact, based on `COMPACTION_RATIO`, once `compact_after` is exceeded."""
        if len(active_commits) <= self.compact_after:
            return []
        sizes = [self._size([commit]) for commit in active_commits]
        start_indices = (
            i
            for i, size in enumerate(sizes[:-1])
            if sum(sizes[i + 1 :]) >= COMPACTION_RATIO * size
        )
        return active_commits[next(start_indices, -2) :]

    def _discard_all_but(self, retained_commits: list[Commit]) -> None:
        """Delete the commits written by this instance, except for `retained_commits`.

        Writes also retain the previous table version, for in-flight readers and micro-batch retries.
        """
        for commit in [
            commit for commit in self._written_here if commit not in retained_commits
        ]:
            Folder(self.spark, commit.path).remove()
            self._written_here.remove(commit)
            self._complete.discard(commit.path)
            self._sizes.pop(commit.path, None)


class AppendTable(StoredTable):
    """An append-only table. Small appends are compacted to keep the number of directories low."""

    def append(
        self, df: DataFrame, label: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append `df` and return the stored rows. Idempotent per label."""
        if (
            to_compact := self._due_for_merging(self._live())
        ) and label not in self.labels():
            compacted_df = (
                self._scan(to_compact).drop("commit").hint("rebalance", *partition_by)
            )
            self._write(
                compacted_df,
                None,
                f"from{to_compact[0].first}",
                _partitioned_by(partition_by),
            )
        return self._write(df, label, "part", _partitioned_by(partition_by))

    def read(self, label: str | None = None) -> DataFrame:
        """Read all rows, or only those recently appended under `label`."""
        commits = (
            [commit for commit in self._commits() if commit.label == label]
            if label
            else self._live()
        )
        return self._scan(commits).drop("commit")


class StreamableTable(AppendTable):
    """An append-only table that supports streaming reads. Requires a file system with atomic directory renames.

    Spark's file source reads every visible file and ignores `_SUCCESS`, so writes are staged in a hidden
    directory and then renamed. Otherwise a micro-batch could include a partial or failed write. Compaction
    is disabled because the source would also pick up the compacted files.
    """

    def position(self) -> int:
        """Return the commit number of the next append."""
        return len(self._commits())

    def stream(self, start_position: int = 0) -> DataFrame:
        """Stream appended rows, starting at commit number `start_position`."""
        # Unlike a directory path, a glob does not need to match anything when the stream starts.
        reader = self.spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        df = reader.parquet(f"{self.path}/commit=*")
        commit_number = F.regexp_extract(
            "_metadata.file_path", r"/commit=(\d+)\.[^/]*/[^/]*$", 1
        ).cast("long")
        return df.filter(commit_number >= start_position) if start_position else df

    def _due_for_merging(self, active_commits: list[Commit]) -> list[Commit]:
        return []

    def _may_have_failed(self, attempts: list[Commit]) -> list[Commit]:
        return []

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        staging_path = f"{self.path}/_unfinished-{uuid.uuid4().hex}"
        super()._save(writer, staging_path)
        Folder(self.spark, staging_path).rename(path)


class SnapshotTable(StoredTable):
    """A table that is fully replaced on each write. Readers see a new snapshot only once it is committed."""

    def replace(
        self, df: DataFrame, label: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table contents with `df`, which may be derived from this table, and return the stored rows."""
        return self._write(df, label, "whole", _partitioned_by(partition_by))

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the commit labelled `before`."""
        return self._scan(self._live(before)).drop("commit")


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    By default, reads keep the latest upsert for each key. Pass `merge` to reduce each key's rows to one
    in a different way, such as by summing them.

    Numerous or large upserts are compacted into buckets by a hash of the first key column. The bucket count
    grows with the data, and every file is sorted by key and uses small pages, so the cost of looking up a few
    keys is roughly independent of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = StoredTable.compact_after,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._merge = merge or (lambda df: latest_per_key(df, self.keys, ["commit"]))
        self.compact_after = compact_after

    def upsert(
        self, df: DataFrame, label: str | None = None, expired: Column | None = None
    ) -> DataFrame:
        """Upsert `df`, which must have unique keys, and return the stored rows. Idempotent per label.

        `expired` is a predicate for stored rows that are no longer needed and can be dropped during compaction.
        """
        if label not in self.labels():
            self.tidy(expired)
        return self._write(df, label, "part", self._sorted)

    def tidy(self, expired: Column | None = None) -> None:
        """Compact recent upserts if there are too many, or bucket the latest one if it is large."""
        active_commits = self._live()
        latest = [commit for commit in active_commits[-1:] if commit.kind == "part"]
        self._rewrite(
            self._due_for_merging(active_commits)
            or (latest if self._buckets_for(latest) > 2 else []),
            expired,
        )

    def compact(self, expired: Column | None = None) -> None:
        """Compact the entire table, dropping rows that match `expired`."""
        self._rewrite(self._live(), expired)

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents with `df`, which must have unique keys."""
        self._write(
            df, None, "whole", self._in_buckets(self._buckets_for(self._live()))
        )

    def read(
        self, before: str | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or the version preceding the upsert labelled `before`.

        `keys_of` contains some or all of the key columns and filters the result to matching keys.
        """
        active_commits = self._live(before)
        df = self._scan_near(active_commits, keys_of)
        if active_commits and keys_of is not None:
            join_keys = [key for key in self.keys if key in keys_of.columns]
            lookup_df = broadcast_if_small(keys_of.select(*join_keys).distinct())
            df = join_on(df, lookup_df, join_keys, "left_semi", match_nulls=True)
        return self._merged(df, active_commits)

    def look_up(self, key_value: object) -> DataFrame:
        """Return rows whose first key equals `key_value`, pushing the filter down to its bucket's Parquet scan."""
        active_commits = self._live()
        key_literal = F.lit(key_value)
        df = self._scan_buckets(
            active_commits, self.spark.range(1).select(key_literal.alias(self.keys[0]))
        )
        return self._merged(
            df.filter(F.col(self.keys[0]).eqNullSafe(key_literal)), active_commits
        )

    def read_unmerged(
        self, before: str | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Return a superset of the rows that `read` would merge, for callers that join and aggregate them."""
        return self._scan_near(self._live(before), keys_of).drop("commit")

    def _merged(self, df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        return (self._merge(df) if len(commits) > 1 else df).select(*self._schema.names)

    def _rewrite(self, commits: list[Commit], expired: Column | None) -> None:
        if commits:
            df = self._merged(self._scan_buckets(commits), commits)
            df = df if expired is None else df.filter(~expired.eqNullSafe(True))
            self._write(
                df,
                None,
                f"from{commits[0].first}",
                self._in_buckets(self._buckets_for(commits)),
            )

    def _buckets_for(self, commits: Sequence[Commit]) -> int:
        """Return a power-of-two bucket count, so a key's bucket at any smaller count can be derived by modulo."""
        return 1 << (self._size(commits) // self._bucket_size()).bit_length()

    def _bucket_size(self) -> int:
        return int(self.spark.conf.get(BUCKET_SIZE_SETTING, str(DEFAULT_BUCKET_SIZE)))

    def _bucket(self, num_buckets: int) -> Column:
        first_key = F.col(self.keys[0]).cast(self._schema[self.keys[0]].dataType)
        return F.pmod(F.xxhash64(first_key), F.lit(num_buckets))

    def _in_buckets(self, num_buckets: int) -> WriteLayout:
        def build_writer(df: DataFrame) -> DataFrameWriter:
            bucketed_df = df.withColumn(
                "bucket", F.concat(self._bucket(num_buckets), F.lit(f"of{num_buckets}"))
            )
            # Unlike a repartition, a rebalance splits a skewed bucket across several tasks.
            return self._sorted(bucketed_df.hint("rebalance", "bucket"), "bucket")

        return build_writer

    def _sorted(self, df: DataFrame, *partition_by: str) -> DataFrameWriter:
        writer = df.sortWithinPartitions(*partition_by, self.keys[0]).write
        return writer.options(**SMALL_PAGE_OPTIONS).partitionBy(*partition_by)

    def _scan_near(
        self, commits: Sequence[Commit], keys_of: DataFrame | None
    ) -> DataFrame:
        """Scan with bucket pruning, plus page skipping for small sets of string keys if the table is large enough."""
        df = self._scan_buckets(commits, keys_of)
        first_key = self.keys[0]
        has_string_key = (
            keys_of is not None
            and first_key in keys_of.columns
            and self._schema[first_key].dataType == StringType()
        )
        if has_string_key and self._size(commits) > self._bucket_size() // 32:
            ids = [
                key
                for (key,) in keys_of.select(first_key)
                .dropna()
                .distinct()
                .take(SMALL_KEY_SET_THRESHOLD + 1)
            ]
            if len(ids) <= SMALL_KEY_SET_THRESHOLD:
                # An IN list with more than ten values would be pushed down only as a min/max range.
                predicates = (
                    F.col(first_key).isin(ids[i : i + 10])
                    for i in range(0, len(ids), 10)
                )
                return df.filter(reduce(or_, predicates, F.isnull(first_key)))
        return df

    def _scan_buckets(
        self, commits: Sequence[Commit], keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Scan unbucketed upserts in full, and prune the other commits' buckets by the first key in `keys_of`."""
        buckets = [
            (
                int(match[1]),
                int(match[2]),
                commit._replace(path=f"{commit.path}/{match[0]}"),
            )
            for commit in commits
            if commit.kind != "part"
            for match in filter(
                None,
                map(
                    _BUCKET_FOLDER_PATTERN.fullmatch,
                    Folder(self.spark, commit.path).names(),
                ),
            )
        ]
        bucket_counts = {count for _, count, _ in buckets}
        if (
            keys_of is not None
            and self.keys[0] in keys_of.columns
            and bucket_counts - {1}
        ):
            bucket_ids = [
                bucket
                for (bucket,) in keys_of.select(self._bucket(max(bucket_counts)))
                .distinct()
                .collect()
            ]
            required_buckets = {
                (bucket % count, count)
                for bucket in bucket_ids
                for count in bucket_counts
            }
            buckets = [entry for entry in buckets if entry[:2] in required_buckets]
        upserts = self._scan([commit for commit in commits if commit.kind == "part"])
        return (
            upserts.unionByName(self._scan([folder for _, _, folder in buckets]))
            if buckets
            else upserts
        )


class CounterTable(KeyedTable):
    """A keyed table whose upserts increment the stored values. All non-key columns must be numeric."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema, keys, self._add_up)

    def _add_up(self, df: DataFrame) -> DataFrame:
        counter_columns = (name for name in self._schema.names if name not in self.keys)
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in counter_columns)
        )


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    active_commits: list[Commit] = []
    for commit in reversed(commits):
        if not active_commits or commit.number < active_commits[-1].first:
            active_commits.append(commit)
    return active_commits[::-1]


def _partitioned_by(columns: Sequence[str]) -> WriteLayout:
    return lambda df: df.write.partitionBy(*columns)

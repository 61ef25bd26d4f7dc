"""Split micro-batches that are too large to cache or retry into chunks by arrival time."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretide.sources.folders import Folder
from featuretide.sources.stored import SnapshotTable

CHUNK_PARTITIONS_SETTING = "spark.featuretide.stretchPartitions"
# Equivalent to 2 TiB of input files at Spark's default of 128 MiB per partition.
DEFAULT_CHUNK_PARTITIONS = 16_384

BatchHandler = Callable[[DataFrame, str], object]


class BacklogProcessor:
    """Passes each micro-batch to `handler`, splitting large ones by `arrival_time` into separately labelled chunks.

    Files are unordered, so the file source cannot split a backlog for a job that depends on arrival order. Instead,
    the backlog is staged once in `folder`, partitioned by chunk. A restart reprocesses only the interrupted chunk.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        arrival_time: Column,
        handler: BatchHandler,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._arrival = F.unix_micros(arrival_time)
        self._process = handler

    def work_through(self, batch: DataFrame, label: str) -> None:
        """Process a micro-batch. To avoid double counting, retries keep the original chunking even if settings change."""
        max_partitions = int(
            self._spark.conf.get(
                CHUNK_PARTITIONS_SETTING, str(DEFAULT_CHUNK_PARTITIONS)
            )
        )
        num_chunks = math.ceil(batch.rdd.getNumPartitions() / max_partitions)
        unchunked_marker = self._entry("begun_whole")
        if unchunked_marker.read_text() == label:
            self._process(batch, label)
        elif num_chunks <= 1 and not self._entry(label).exists():
            unchunked_marker.write_text(label)
            self._process(batch, label)
        elif not self._entry(f"{label}/done").exists():
            self._in_stretches(batch, label, num_chunks)

    def _in_stretches(self, batch: DataFrame, label: str, num_chunks: int) -> None:
        schema = f"{batch.schema.toNullable().toDDL()}, stretch int"
        staging_table = SnapshotTable(self._spark, f"{self._folder}/{label}", schema)
        if label not in staging_table.labels():
            staging_table.replace(
                batch.withColumn("stretch", self._stretch(batch, num_chunks)),
                label,
                ["stretch"],
            )
        staged_df = staging_table.read()
        for (chunk_id,) in sorted(staged_df.select("stretch").distinct().collect()):
            if not (done_marker := self._entry(f"{label}/done-{chunk_id}")).exists():
                self._process(
                    staged_df.filter(F.col("stretch") == chunk_id).drop("stretch"),
                    f"{label}-{chunk_id}",
                )
                done_marker.write_text("")
        self._entry(f"{label}/done").write_text("")
        staging_table.discard_own_writes()

    def _stretch(self, batch: DataFrame, num_chunks: int) -> Column:
        """Assign increasing chunk IDs by approximate arrival time quantile. Equal timestamps always share a chunk."""
        quantiles = [i / num_chunks for i in range(1, num_chunks)]
        [(boundaries,)] = batch.agg(
            F.percentile_approx(self._arrival, [*quantiles, 1.0])
        ).collect()
        return F.size(
            F.filter(
                F.lit(sorted(set(boundaries or [0]))),
                lambda boundary: boundary < self._arrival,
            )
        )

    def _entry(self, name: str) -> Folder:
        return Folder(self._spark, f"{self._folder}/{name}")

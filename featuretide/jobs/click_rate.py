"""Hourly click rates computed from the nightly dumps, including late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuretide.config import DEFAULTS, FeatureConfig
from featuretide.functions.instants import format_time_of_day
from featuretide.jobs.daily_loads import DailyTable, format_day
from featuretide.operators.decoding import decode_dump, filter_rejected
from featuretide.operators.features import click_branch, with_rates
from featuretide.operators.joins import broadcast_if_small
from featuretide.sources.stored import SnapshotTable
from featuretide.workspace import cached


def write_click_rate_report(
    dump: DataFrame, output_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Overwrite `output_dir`/report with the rates for all of `dump`, and `output_dir`/skipped with invalid rows."""
    spark = dump.sparkSession
    decoded = decode_dump(dump)
    SnapshotTable(spark, f"{output_dir}/skipped").replace(
        filter_rejected(decoded).select(*dump.columns, "reason")
    )
    window_label = F.concat_ws(
        " - ", format_time_of_day("window_start"), format_time_of_day("window_end")
    )
    report = (
        click_branch(config).values(decoded).withColumn("window_label", window_label)
    )
    return SnapshotTable(spark, f"{output_dir}/report").replace(
        report.select(
            "user_id",
            "window_start",
            "window_label",
            "total_events",
            "clicks",
            "click_rate",
        )
    )


class NightlyClickRates:
    """A persistent table of hourly click rates, updated incrementally from each nightly dump."""

    KEY = ("user_id", "window_start")
    # Each row also stores its own dump's deltas, so the running totals can be recomputed.
    ADDED = {"total_events": "dump_events", "clicks": "dump_clicks"}
    SCHEMA = (
        "dump_date date, user_id string, window_start timestamp, total_events bigint, clicks bigint, "
        "click_rate string, change_kind string, dump_events bigint, dump_clicks bigint"
    )

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = DailyTable(
            spark, f"{output_dir}/click_rates", self.SCHEMA, self.KEY
        )

    def merge(self, dumps: DataFrame) -> None:
        """Merge dumps that are new or have additional rows, oldest first, and reprocess any later stored dumps."""
        loaded = self.table.loads()
        pending = self.table.pending(dumps, "dump_date")
        # A dump is stale if an older one was merged after it, or is about to be.
        load_order = [*loaded, *pending]
        stale_days = {
            day for index, day in enumerate(loaded) if day > min(load_order[index:])
        } - pending.keys()
        loads = {day: loaded[day] for day in stale_days} | pending
        if not loads:
            return
        deltas = click_branch().panes(
            decode_dump(dumps.filter(format_day("dump_date").isin(*pending))),
            "dump_date",
        )
        deltas = deltas.withColumnsRenamed({"pane_start": "window_start", **self.ADDED})
        with cached(
            deltas.unionByName(self.table.changes(stale_days).select(deltas.columns))
        ) as counts:
            self.table.upsert_days(
                self._summed(counts, self.table.changes(loaded.keys() - loads)),
                "dump_date",
                loads,
            )

    def changes(self) -> DataFrame:
        """Return the change log, with one row per key for each dump that affects it."""
        return self.table.changes().drop(*self.ADDED.values())

    def _summed(self, counts: DataFrame, history: DataFrame) -> DataFrame:
        """Compute running totals per key and dump. Only `history` rows in the affected hours are shuffled."""
        affected_hours = broadcast_if_small(counts.select("window_start").distinct())
        history = history.join(affected_hours, "window_start", "left_semi")
        # A key has at most one row per dump.
        running_window = Window.partitionBy(*self.KEY).orderBy("dump_date")
        totals = counts.unionByName(history.select(counts.columns)).withColumns(
            {
                **{
                    total_col: F.sum(delta_col).over(running_window)
                    for total_col, delta_col in self.ADDED.items()
                },
                "change_kind": F.when(
                    F.row_number().over(running_window) == 1, "insert"
                ).otherwise("update"),
            }
        )
        return with_rates(totals, "click_rate")

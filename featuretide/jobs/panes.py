"""Store sliding-window engagement as per-pane counts, so a late event updates one row instead of three."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretide.config import DEFAULTS, FeatureConfig
from featuretide.functions.decimals import array_sum
from featuretide.functions.instants import utc_date
from featuretide.jobs.daily_loads import DailyTable, format_day
from featuretide.operators.features import WINDOW_COLUMNS, content_branch, with_rates


class ContentPanes:
    """A stored table with one row of counts per content item, pane and UTC arrival date."""

    KEY = ("content_id", "pane_start", "load_date")
    SCHEMA = "content_id string, pane_start timestamp, load_date date, views bigint, engagements bigint"

    def __init__(
        self, spark: SparkSession, folder: str, config: FeatureConfig = DEFAULTS
    ) -> None:
        self._contents = content_branch(config)
        self.table = DailyTable(spark, f"{folder}/panes", self.SCHEMA, self.KEY)

    def load(self, events: DataFrame) -> None:
        """Upsert pane counts for new arrival dates, and replace them for dates that gained events since loading."""
        load_date = utc_date("arrived_at").alias("load_date")
        dated_events = events.select(
            "event_id", "content_id", "event_type", "event_time", load_date
        )
        if pending_days := self.table.pending(dated_events, "load_date"):
            panes = self._contents.panes(
                dated_events.filter(format_day("load_date").isin(*pending_days)),
                "load_date",
            )
            self.table.upsert_days(panes, "load_date", pending_days)

    def windows(self) -> DataFrame:
        """Return the sliding-window features, with the number of panes and loads contributing to each window."""
        branch = self._contents
        counts = branch.gather_panes(
            self.table.changes(), "pane_start", "load_date", *branch.sums
        ).select(
            "content_id",
            *WINDOW_COLUMNS,
            F.size(F.array_distinct("pane_start")).alias("panes"),
            F.size(F.array_distinct("load_date")).alias("loads"),
            *(array_sum(name).alias(name) for name in branch.sums),
        )
        return with_rates(counts, *branch.features)

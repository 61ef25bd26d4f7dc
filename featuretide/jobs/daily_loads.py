"""Incremental daily loads, with each load's row count and checksum tracked in the table's commit labels."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretide.sources.stored import Commit, KeyedTable
from featuretide.workspace import materialize, scratch_scope


class DailyLoad(NamedTuple):
    """The row count and checksum of one day's input."""

    rows: int
    checksum: int


def format_day(day_column: str) -> Column:
    """Cast a date to a string, so that it reaches Python without going through Java's legacy calendar."""
    return F.col(day_column).cast("string")


class DailyTable(KeyedTable):
    """A keyed table with one upsert per day, which is rewritten if that day's input grows."""

    def loads(self) -> dict[str, DailyLoad]:
        """Return the row count and checksum of each day's latest load, in load order."""
        return {
            day: DailyLoad(*map(int, commit.label.split("_")[1:3]))
            for day, commit in self._newest_per_day().items()
        }

    def pending(self, df: DataFrame, day_column: str) -> dict[str, DailyLoad]:
        """Return the days that are new or have additional rows. `df` must have all rows to date for each day in it."""
        checksum = F.sum(F.pmod(F.xxhash64(*df.columns), F.lit(2**20)))
        daily_stats = (
            df.groupBy(format_day(day_column)).agg(F.count("*"), checksum).collect()
        )
        loaded = self.loads()
        pending = {
            day: DailyLoad(*stats)
            for day, *stats in daily_stats
            if DailyLoad(*stats) != loaded.get(day)
        }
        for day in pending.keys() & loaded.keys():
            if pending[day].rows <= loaded[day].rows:
                raise ValueError(
                    f"{day} lacks rows that it was loaded with; give all its rows, old and new"
                )
        return pending

    def upsert_days(
        self, changes: DataFrame, day_column: str, loads: Mapping[str, DailyLoad]
    ) -> None:
        """Materialize `changes` once, then upsert each day in chronological order."""
        with scratch_scope(self.spark):
            by_day = materialize(changes, day_column)
            for index, (day, load) in enumerate(
                sorted(loads.items()), len(self._upserts())
            ):
                self.upsert(
                    by_day.filter(format_day(day_column) == day),
                    f"{day}_{load.rows}_{load.checksum}_{index}",
                )

    def changes(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the rows from each day's latest upsert, optionally restricted to `days`."""
        commits = [
            commit
            for day, commit in self._newest_per_day().items()
            if days is None or day in days
        ]
        return self._scan(commits).drop("commit")

    def _upserts(self) -> list[Commit]:
        return [commit for commit in self._commits() if commit.kind == "part"]

    def _newest_per_day(self) -> dict[str, Commit]:
        latest_commits = {
            commit.label.split("_")[0]: commit for commit in self._upserts()
        }
        return dict(sorted(latest_commits.items(), key=lambda entry: entry[1].number))

    def _discard_all_but(self, retained_commits: list[Commit]) -> None:
        super()._discard_all_but([*retained_commits, *self._upserts()])

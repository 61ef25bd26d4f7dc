"""Serving views of the feature log: latest values, feature age and value history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretide.functions.decimals import plain_decimal
from featuretide.functions.instants import (
    DAY,
    HOUR,
    floor_timestamp,
    to_micros,
    micros_between,
    millis_between,
    parse_any_zone,
    utc_date,
)
from featuretide.operators.affinity import AFFINITY_PREFIX
from featuretide.operators.features import FEATURE_KEY, RATIO_FEATURES
from featuretide.operators.joins import join_on
from featuretide.operators.quantiles import approximate_quantiles, exact_percentiles
from featuretide.operators.ranking import latest_per_key
from featuretide.operators.running import (
    running_count,
    running_last,
    running_max,
    with_running_aggregates,
)
from featuretide.sources.inputs import RECORD_ARRIVAL_ORDER
from featuretide.workspace import materialize


def filter_keyed_records(records: DataFrame) -> DataFrame:
    """Keep records with a non-null `entity_id`. A null feature name is still a valid key."""
    return records.filter(F.col("entity_id").isNotNull())


def get_latest_values(records: DataFrame) -> DataFrame:
    """Return the latest record per entity and feature by arrival order, regardless of `computed_at`."""
    return latest_per_key(
        filter_keyed_records(records), FEATURE_KEY, RECORD_ARRIVAL_ORDER
    )


def get_latest_by_computed_at(records: DataFrame) -> DataFrame:
    """Return the latest record per entity and feature by `computed_at`, so stale redeliveries cannot overwrite it.

    `served_record_id` identifies the latest arrival, and `served_behind_ms` is how much earlier it was computed.
    Records with an unparseable timestamp are treated as the oldest, and ties keep the latest arrival.
    """
    parsed = filter_keyed_records(records).withColumn(
        "computed_at", parse_any_zone(F.col("computed_at"))
    )
    latest_arrival = F.max(F.struct(*RECORD_ARRIVAL_ORDER, "computed_at"))
    return latest_per_key(
        parsed,
        FEATURE_KEY,
        ["computed_at", *RECORD_ARRIVAL_ORDER],
        served=latest_arrival,
    ).select(
        *FEATURE_KEY,
        "record_id",
        "feature_value",
        "computed_at",
        F.col("served.record_id").alias("served_record_id"),
        millis_between("served.computed_at", "computed_at").alias("served_behind_ms"),
    )


def build_feature_vectors(records: DataFrame) -> DataFrame:
    """Build one typed row per entity. Latest values that are not plain decimals are omitted, not filled from older ones."""
    latest = get_latest_values(records.drop("computed_at")).withColumn(
        "value", plain_decimal(F.col("feature_value"))
    )
    name = F.col("feature_name")
    value = F.col("value")
    affinity = F.struct(
        F.substr(name, F.lit(len(AFFINITY_PREFIX) + 1)).alias("category"), value
    )
    affinities = F.collect_list(
        F.when(name.startswith(AFFINITY_PREFIX) & value.isNotNull(), affinity)
    )
    entities = latest.groupBy("entity_id").agg(
        *(
            F.max(F.when(name == feature, value)).alias(feature)
            for feature in RATIO_FEATURES
        ),
        F.sort_array(affinities).alias("affinities"),
        F.max("arrived_at").alias("updated_at"),
    )
    return entities.select(
        "entity_id",
        *RATIO_FEATURES,
        F.col("affinities.category").alias("affinity_categories"),
        F.col("affinities.value").alias("affinity_values"),
        "updated_at",
    )


def build_value_history(records: DataFrame) -> DataFrame:
    """Collapse consecutive equal values per key into one row, with the interval in which that value was served."""
    keyed = filter_keyed_records(records).select(
        *FEATURE_KEY, *RECORD_ARRIVAL_ORDER, "feature_value"
    )
    value = F.struct("feature_value")
    run_starts = (
        with_running_aggregates(
            keyed,
            FEATURE_KEY,
            RECORD_ARRIVAL_ORDER,
            place=running_count(),
            before=running_last(value, include_current=False),
        )
        .filter(~F.col("before").eqNullSafe(value))
        .drop("before")
    )
    # Add a sentinel row after each key's last record so the final, open-ended run also gets a length.
    sentinels = keyed.groupBy(*FEATURE_KEY).agg((F.count("*") + 1).alias("place"))
    boundaries = materialize(
        run_starts.unionByName(sentinels, allowMissingColumns=True)
    )
    next_boundary = running_last(F.struct("place", "arrived_at"), include_current=False)
    runs = with_running_aggregates(
        boundaries, FEATURE_KEY, ["place"], backwards=True, following=next_boundary
    )
    return runs.filter(F.col("record_id").isNotNull()).select(
        "record_id",
        *FEATURE_KEY,
        "feature_value",
        F.col("arrived_at").alias("valid_from"),
        F.col("following.arrived_at").alias("valid_to"),
        (F.col("following.place") - F.col("place")).alias("records"),
    )


def count_delivery_anomalies(records: DataFrame) -> DataFrame:
    """Count delivery anomalies per arrival hour by comparing each affinity update with its key's previous maximum.

    Counts never decrease, so faults can be detected from the log alone: `repeats` are duplicate deliveries, and
    `fallbacks` overwrote a newer value. `jumps` increased by more than one, which means lost updates if the writer
    emits every increment. Values that are not valid 64-bit counts are `unreadable` and excluded from comparisons.
    """
    name = F.col("feature_name")
    value = F.col("feature_value")
    count = F.col("count")
    previous_max = F.col("highest")
    updates = (
        filter_keyed_records(records)
        .filter(name.isNull() | name.startswith(AFFINITY_PREFIX))
        .select(
            *FEATURE_KEY,
            *RECORD_ARRIVAL_ORDER,
            F.when(value.rlike(r"\A\d+\z"), value.try_cast("long")).alias("count"),
        )
    )
    return (
        with_running_aggregates(
            updates,
            FEATURE_KEY,
            RECORD_ARRIVAL_ORDER,
            highest=running_max(count, include_current=False),
        )
        .groupBy(floor_timestamp("arrived_at", HOUR).alias("arrival_hour"))
        .agg(
            F.count("*").alias("updates"),
            F.count_if(count == previous_max).alias("repeats"),
            F.count_if(count < previous_max).alias("fallbacks"),
            F.count_if(count - previous_max > 1).alias("jumps"),
            F.count_if(count.isNull()).alias("unreadable"),
        )
    )


def compute_feature_age_stats(
    records: DataFrame, stale_after: timedelta = DAY
) -> DataFrame:
    """Compute age statistics for each feature's latest values as of the log's last arrival. Percentiles are exact."""
    as_of = records.agg(F.max("arrived_at")).scalar()
    latest = get_latest_values(records.drop("feature_value"))
    ages = latest.select(
        "feature_name",
        micros_between(parse_any_zone(F.col("computed_at")), as_of).alias("age"),
    )
    histogram = materialize(ages.groupBy("feature_name", "age").count())

    age, count = F.col("age"), F.col("count")
    totals = histogram.groupBy("feature_name").agg(
        F.sum(count).alias("entities"),
        F.sum(F.when(age.isNull(), count).otherwise(0)).alias("unreadable"),
        F.sum(F.when(age > to_micros(stale_after), count).otherwise(0)).alias("stale"),
    )
    percentiles = {"p50_age_ms": 50, "p99_age_ms": 99, "max_age_ms": 100}
    age_percentiles = exact_percentiles(
        histogram, ["feature_name"], "age", **percentiles
    )
    report = join_on(
        totals, age_percentiles, ["feature_name"], "left", match_nulls=True
    )
    return report.withColumns({name: F.col(name) / 1000 for name in percentiles})


def compute_daily_value_quantiles(records: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and approximate quantiles of numeric values per feature and arrival date."""
    return (
        records.withColumn("value", plain_decimal(F.col("feature_value")))
        .groupBy("feature_name", utc_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("value").alias("records"),
            F.min("value").alias("min_value"),
            *approximate_quantiles("value", p50=0.5, p90=0.9, p99=0.99),
            F.max("value").alias("max_value"),
        )
        .filter(F.col("records") > 0)
    )

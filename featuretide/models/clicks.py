"""Click prediction from the features. Models are trained on events before a cutoff and evaluated on the rest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretide.models.logistic import LogisticModel
from featuretide.operators.point_in_time import (
    compute_point_in_time_features,
    compute_served_click_rates,
)
from featuretide.sources.stored import SnapshotTable
from featuretide.workspace import materialize, scratch_scope

FEATURES = ("click_rate", "avg_dwell_time", "engagement_rate", "affinity")
RIDGE_PENALTY = 0.01
REFRESH_MODES = ("fresh", "nightly")


def build_click_examples(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return each timestamped event with its point-in-time features from before the event and a `clicked` label."""
    with_features = compute_point_in_time_features(
        events, metadata, "event_time", "event_type"
    )
    clicked = F.col("event_type").eqNullSafe("click").alias("clicked")
    return with_features.select("event_id", "event_time", clicked, *FEATURES)


def train_click_model(examples: DataFrame) -> LogisticModel:
    input_cols = [
        f"{name}_{suffix}" for name in FEATURES for suffix in ("level", "absent")
    ]
    return LogisticModel.fit(
        _with_model_inputs(examples),
        input_cols,
        F.col("clicked"),
        penalty=RIDGE_PENALTY,
    )


def train_if_missing(
    events: DataFrame, metadata: DataFrame, cutoff: datetime, model_path: str
) -> None:
    """Train on the events before `cutoff` and save the model, unless one already exists at `model_path`."""
    spark = events.sparkSession
    if not SnapshotTable(spark, model_path).labels():
        with scratch_scope(spark):
            # An event's features depend only on earlier events, so the later ones need not be read.
            examples = materialize(
                build_click_examples(
                    events.filter(F.col("event_time") < cutoff), metadata
                )
            )
            train_click_model(examples).save(spark, model_path)


def score_clicks(examples: DataFrame, model: LogisticModel) -> DataFrame:
    """Add the click `probability` to a batch or streaming DataFrame that has the four feature columns."""
    return _with_model_inputs(examples).select(
        *examples.columns, model.probability().alias("probability")
    )


def train_and_score(
    events: DataFrame, metadata: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on the events before `cutoff`, save the model, and score the remaining events with the saved model."""
    spark = events.sparkSession
    examples = materialize(build_click_examples(events, metadata))
    train_click_model(examples.filter(F.col("event_time") < cutoff)).save(
        spark, model_path
    )
    scored = score_clicks(
        examples.filter(F.col("event_time") >= cutoff),
        LogisticModel.load(spark, model_path),
    )
    return scored.select("event_id", "clicked", "probability")


def compare_refresh_modes(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare the held-out log loss of click models that use the hourly rate, the nightly rate, or only an intercept.

    Events with equal rates and label are aggregated into one weighted row, so training reads far fewer rows.
    """
    if cutoff.timestamp() % 3600:
        raise ValueError("the cutoff must fall on a whole hour")
    inputs = {}
    for mode in REFRESH_MODES:
        inputs[f"{mode}_rate"] = F.coalesce(f"{mode}.click_rate", F.lit(0.0))
        inputs[f"{mode}_absent"] = F.col(mode).isNull().cast("int")
    label_counts = F.create_map(
        F.lit(True), "clicks", F.lit(False), F.col("total_events") - F.col("clicks")
    )
    examples = materialize(
        compute_served_click_rates(events)
        .withColumns({**inputs, "is_training": F.col("event_hour") < cutoff})
        .select(
            *inputs, "is_training", F.explode(label_counts).alias("clicked", "events")
        )
        .filter(F.col("events") > 0)
        .groupBy(*inputs, "is_training", "clicked")
        .agg(F.sum("events").alias("events"))
    )

    clicked, count = F.col("clicked"), F.col("events")
    variants = {mode: [f"{mode}_rate", f"{mode}_absent"] for mode in REFRESH_MODES} | {
        "constant": []
    }
    train_events = F.coalesce(F.sum(F.when(F.col("is_training"), count)), F.lit(0))
    test_count = F.when(~F.col("is_training"), count)
    results = []
    for variant, input_cols in variants.items():
        model = LogisticModel.fit(
            examples.filter("is_training"), input_cols, clicked, count, tolerance=1e-12
        )
        mean_loss = F.sum(model.log_loss(clicked) * test_count) / F.sum(test_count)
        results.append(
            F.struct(
                F.lit(variant).alias("variant"),
                train_events.alias("train_events"),
                F.coalesce(F.sum(test_count), F.lit(0)).alias("test_events"),
                F.when(train_events > 0, mean_loss).alias("log_loss"),
            )
        )
    return examples.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _with_model_inputs(examples: DataFrame) -> DataFrame:
    """Add a null indicator and a log transform of each feature, since dwell times and counts are long-tailed."""
    inputs = {}
    for name in FEATURES:
        inputs[f"{name}_level"] = F.log1p(F.greatest(name, F.lit(0)))
        inputs[f"{name}_absent"] = F.col(name).isNull().cast("int")
    return examples.withColumns(inputs)

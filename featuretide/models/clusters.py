"""K-means clustering on DataFrame columns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featuretide.workspace import materialize

# MLlib fails if initialization finds fewer than k centres, which can happen with its default of two steps.
INIT_STEPS = 5


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending indices and their values. A JSON round trip avoids a Python UDF."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.from_json(
        F.to_json(F.struct(struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def cluster_users(
    points: DataFrame, k: int, output_col: str, max_iter: int
) -> DataFrame:
    """Assign each `user_id` to one of at most `k` clusters by its `features`, with the cluster ID in `output_col`."""
    points = materialize(points)
    k = points.select("features").distinct().limit(k).count()
    if k < 2:
        return points.select("user_id", F.lit(0).alias(output_col))
    model = KMeans(
        k=k, initSteps=INIT_STEPS, maxIter=max_iter, seed=1, predictionCol=output_col
    ).fit(points)
    return model.transform(points).select("user_id", output_col)

"""Guest segmentation by stay frequency, nights and spending."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innstar.bookings import stays_with_booking
from innstar.session import run_concurrently
from innstar.sources.feeds import FeedFolder
from innstar.sources.scratch import materialize

# k-means converges to a local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 4
# Convergence threshold for centroid movement, as a fraction of the RMS point-to-centroid distance.
TOLERANCE = 0.01


def guest_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate stays, nights and spending per guest with a stay; assign one of five segments."""
    guests = (
        stays_with_booking(FeedFolder(spark, source_dir), "guest_id")
        .groupBy("guest_id")
        .agg(
            F.expr("count(*) AS stays"),
            F.expr("sum(total_nights) AS nights"),
            F.expr("sum(total_paid) AS paid"),
        )
    )
    return with_segment(guests, ["stays", "nights", "paid"], segments=5)


def with_segment(df: DataFrame, measures: Sequence[str], segments: int) -> DataFrame:
    """Add a ``segment`` column using k-means on the standardised logs of non-negative measures.

    Segments are numbered from 0 in ascending order of the sum of their centroid coordinates.
    """
    df = materialize(df)
    log_exprs = [f"log1p({name})" for name in measures]
    stats = df.selectExpr(
        *(f"array(avg({x}), stddev_pop({x}))" for x in log_exprs)
    ).first()
    scaled_exprs = {
        f"_axis_{name}": f"({log_expr} - {mean!r}D) / {stddev!r}D"
        for name, log_expr, (mean, stddev) in zip(measures, log_exprs, stats)
        if stddev and stddev > 1e-12
    }
    if not scaled_exprs:
        return df.selectExpr("*", "0 AS segment")
    feature_cols = list(scaled_exprs)
    points = df.withColumns({name: F.expr(expr) for name, expr in scaled_exprs.items()})
    distances = (
        " + ".join(
            f"pow({name} - {float(x)!r}D, 2)" for name, x in zip(feature_cols, centroid)
        )
        for centroid in sorted(
            _fit_best_model(points, feature_cols, segments).clusterCenters(), key=sum
        )
    )
    candidates = ", ".join(
        f"struct({d} AS far, {i} AS segment)" for i, d in enumerate(distances)
    )
    return points.selectExpr(
        *df.columns, f"array_min(array({candidates})).segment AS segment"
    )


def _fit_best_model(
    points: DataFrame, feature_cols: Sequence[str], segments: int
) -> KMeansModel:
    """Fit k-means on distinct points weighted by row count and return the lowest-cost model."""
    point_counts = points.groupBy(*feature_cols).agg(F.expr("count(*) AS weight"))
    weighted = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(materialize(point_counts.sortWithinPartitions(*feature_cols)))

    def fit(seed: int, **params: float) -> KMeansModel:
        k_means = KMeans(
            k=segments, seed=seed, weightCol="weight", initSteps=segments, **params
        )
        return k_means.fit(weighted)

    rms_distance = math.sqrt(fit(0, maxIter=2).summary.trainingCost / points.count())
    fit_to_convergence = partial(fit, maxIter=100, tol=TOLERANCE * rms_distance)
    models = run_concurrently(
        points.sparkSession, fit_to_convergence, range(NUM_INITIALIZATIONS)
    )
    return min(models, key=lambda model: model.summary.trainingCost)

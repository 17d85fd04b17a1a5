"""Predict the probability that a pair is seen again within a time horizon.

To avoid data leakage, training must not use data from the cutoff onward. The model is trained on
features as of one horizon earlier, where labels are known, and scores features as of the cutoff.
"""

import math
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcensus.functions import dates
from ipcensus.operators.inventory import PAIR_KEYS
from ipcensus.sinks.table import overwrite_table
from ipcensus.workspace import (
    materialize,
    materialize_with_metrics,
    create_literal_frame,
)

# Per pair: total active days, active days within the last horizon, and days since last activity.
FEATURES = ("days", "recent_days", "idle_days")

_MODEL_SCHEMA = ", ".join(f"{name} double" for name in ("intercept", *FEATURES))


def predict_returns(
    sightings: DataFrame,
    cutoff: datetime,
    model_table: str,
    horizon: timedelta = timedelta(days=14),
) -> DataFrame:
    """Score each pair seen before the cutoff, returning ``probability`` and the ``returned`` label."""
    # Aggregate to one row per pair and day, splitting days that contain a period boundary.
    period_starts = (cutoff - 2 * horizon, cutoff - horizon, cutoff)
    period = sum((F.col("written_at") >= start).cast("int") for start in period_starts)
    features = materialize(
        sightings.where(F.col("written_at") < cutoff + horizon)
        .groupBy(*PAIR_KEYS, dates.utc_date("written_at").alias("log_date"), period)
        .agg(F.min("written_at").alias("written_at"))
        .groupBy(PAIR_KEYS)
        .agg(
            _history_features_at(cutoff - horizon, horizon).alias("earlier"),
            _history_features_at(cutoff, horizon).alias("current"),
        )
    )
    examples = features.select("earlier.*").where(F.col("days") > 0)
    model = overwrite_table(fit(examples), model_table)
    current = features.select(*PAIR_KEYS, "current.*").where(F.col("days") > 0)
    return with_probability(current, model).select(
        *PAIR_KEYS, "probability", "returned"
    )


def _history_features_at(as_of: datetime, horizon: timedelta) -> Column:
    written_at = F.col("written_at")
    is_past = written_at < as_of
    last_active_date = F.max(F.when(is_past, F.col("log_date")))
    return F.struct(
        F.count_if(is_past).alias("days"),
        F.count_if(is_past & (written_at >= as_of - horizon)).alias("recent_days"),
        F.datediff(dates.utc_date(F.lit(as_of)), last_active_date).alias("idle_days"),
        F.bool_or(~is_past & (written_at < as_of + horizon)).alias("returned"),
    )


def fit(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on log-transformed features and return one row of coefficients.

    The features are day counts, so duplicate examples are aggregated into sample weights. The size
    of the training set then depends only on the date range.
    """
    weighted, class_counts = materialize_with_metrics(
        examples.groupBy(*FEATURES, "returned").count(),
        returned=F.coalesce(F.sum(F.when(F.col("returned"), F.col("count"))), F.lit(0)),
        gone=F.coalesce(F.sum(F.when(~F.col("returned"), F.col("count"))), F.lit(0)),
    )
    if class_counts["returned"] and class_counts["gone"]:
        training = weighted.select(
            array_to_vector(F.array(*map(F.log1p, FEATURES))).alias("features"),
            F.col("returned").cast("double").alias("label"),
            F.col("count").cast("double").alias("weight"),
        )
        model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
            training
        )
        coefficients = (model.intercept, *model.coefficients.toArray().tolist())
    else:
        # Training needs both classes; fall back to odds that increase with the active days.
        coefficients = (
            math.log((class_counts["returned"] + 1) / (class_counts["gone"] + 2)),
            1.0,
            0.0,
            0.0,
        )
    return create_literal_frame(examples.sparkSession, [coefficients], _MODEL_SCHEMA)


def with_probability(features: DataFrame, model: DataFrame) -> DataFrame:
    """Score each feature row with a stored model, adding a ``probability`` column."""
    coefficients = model.first()
    logit = (
        sum(F.log1p(name) * coefficients[name] for name in FEATURES)
        + coefficients.intercept
    )
    return features.withColumn("probability", 1 / (1 + F.exp(-logit)))

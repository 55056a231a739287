"""Expected fare model and anomaly detection for fares that pass validation but are implausible."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, greatest, least, lit

from stewardry.functions.numbers import is_finite, signed_log_bucket
from stewardry.functions.times import minutes_between
from stewardry.operators.joins import lookup
from stewardry.operators.learning import is_held_out
from stewardry.sources.lake import Lake
from stewardry.sources.scratch import materialize_measuring
from stewardry.sources.tables import DROPOFF, PICKUP, read_table

# A fare is suspicious if its absolute error exceeds both this amount and this fraction of the expected fare.
SUSPICIOUS_AMOUNT, SUSPICIOUS_SHARE = 10, 0.5

# A meter charges a base fare, a rate per mile and a rate per minute.
TARIFF_COLUMNS = ("base", "per_mile", "per_minute")
_MEASURES = ("trip_distance", "minutes", "fare_amount")

# Trips are grouped into log-scale bins, 9% wide in each measure, and the model is fitted on the bin means.
_BINS_PER_DOUBLING = 8

# The relative residual at which a bin's weight is halved, for each iteration of the fit.
_TOLERANCES = (0.3, 0.1, 0.03, 0.01, 0.01, 0.01)

# Weight of the prior tariff as a fraction of one trip. Regularises fits that are underdetermined by too few trips.
_PRIOR_WEIGHT = 0.01

# Products of two measures must stay finite.
_MAX_MEASURE_VALUE = 1e100


class FareModel(NamedTuple):
    """``TARIFF_COLUMNS`` for each rate code seen in training (including null), and a fallback for unseen codes."""

    by_code: DataFrame
    overall: dict[str, float]

    def with_expected_fare(self, trips: DataFrame) -> DataFrame:
        base, per_mile, per_minute = (
            coalesce(name, lit(self.overall[name])) for name in TARIFF_COLUMNS
        )
        fare = (
            base
            + per_mile * _cap_measure("trip_distance")
            + per_minute * col("minutes")
        )
        with_tariffs = lookup(
            trips, self.by_code.select("ratecodeid", *TARIFF_COLUMNS), ["ratecodeid"]
        )
        return with_tariffs.select(
            *trips.columns, greatest(fare, lit(0.0)).alias("expected_fare")
        )


def with_duration_minutes(trips: DataFrame) -> DataFrame:
    """Add the trip duration as a ``minutes`` column."""
    return trips.withColumn("minutes", minutes_between(col(PICKUP), col(DROPOFF)))


def is_suspicious(expected: Column) -> Column:
    """Return whether fare_amount deviates from the expected fare by more than the anomaly threshold."""
    threshold = greatest(lit(SUSPICIOUS_AMOUNT), SUSPICIOUS_SHARE * expected)
    return F.abs(col("fare_amount").cast("double") - expected) > threshold


def _cap_measure(name: str) -> Column:
    return least(col(name).cast("double"), lit(_MAX_MEASURE_VALUE))


def _fit_robust_regression(bins: DataFrame, prior: list[float]) -> DataFrame:
    """Regress y on x0, x1, x2 per ratecodeid; return trip counts and coefficients w0, w1, w2, shrunk towards ``prior``.

    Uses iteratively reweighted least squares to downweight bins with large residuals. Binning bounds the size of
    each group, regardless of how many trips a rate code has.
    """

    def fit_group(group: pa.Table) -> pa.Table:
        x = np.column_stack([group[name] for name in ("x0", "x1", "x2")])
        y = group["y"].to_numpy()
        trip_counts = group["trips"].to_numpy()
        coefficients = np.array(prior)
        for tolerance in _TOLERANCES:
            weights = trip_counts / (1 + ((y - x @ coefficients) / tolerance) ** 2)
            weighted_xt = x.T * (
                weights / weights.sum() * trip_counts.sum() / _PRIOR_WEIGHT
            )
            coefficients = np.linalg.solve(
                weighted_xt @ x + np.eye(3), weighted_xt @ y + prior
            )
        # Round away floating-point noise that depends on summation order.
        rounded = {f"w{i}": [coef] for i, coef in enumerate(coefficients.round(5))}
        return pa.table(
            {
                "ratecodeid": group["ratecodeid"][:1],
                "trips": [trip_counts.sum()],
                **rounded,
            }
        )

    schema = "ratecodeid bigint, trips bigint, w0 double, w1 double, w2 double"
    return bins.groupBy("ratecodeid").applyInArrow(fit_group, schema)


def fit_fare_model(trips: DataFrame) -> FareModel:
    """Fit an overall tariff, then use it as the prior for each rate code's tariff, in a single pass over the trips.

    Each measure is scaled by its typical magnitude, so the fit is independent of currency. Each bin is normalised by
    the sum of its features, so an outlier distance has no more leverage than any other trip.
    """
    bin_keys = (signed_log_bucket(col(name), _BINS_PER_DOUBLING) for name in _MEASURES)
    means = (avg(_cap_measure(name)).alias(name) for name in _MEASURES)
    bins = trips.groupBy("ratecodeid", *bin_keys).agg(count("*").alias("trips"), *means)
    magnitudes = {
        name: expr(f"round(sum(trips * log2({name} + 0.01D)) / sum(trips))")
        for name in _MEASURES
    }
    bins, magnitudes = materialize_measuring(
        bins.select("ratecodeid", "trips", *_MEASURES), "cells", **magnitudes
    )
    distance_scale, duration_scale, fare_scale = (
        2.0 ** (magnitudes[name] or 0) for name in _MEASURES
    )
    features = [
        "1D",
        f"trip_distance / {distance_scale}D",
        f"minutes / {duration_scale}D",
    ]
    scaled = dict(
        zip(("x0", "x1", "x2", "y"), [*features, f"fare_amount / {fare_scale}D"])
    )
    bins = bins.selectExpr(
        "ratecodeid",
        "trips",
        *(f"{v} / ({' + '.join(features)}) AS {k}" for k, v in scaled.items()),
    )

    pooled = _fit_robust_regression(
        bins.withColumn("ratecodeid", lit(0).cast("bigint")), [1 / 3] * 3
    ).first()
    overall = list(pooled[2:]) if pooled else [0.0] * 3
    scales = (fare_scale, fare_scale / distance_scale, fare_scale / duration_scale)
    rates = (
        (col(f"w{i}") * scale).alias(name)
        for i, (name, scale) in enumerate(zip(TARIFF_COLUMNS, scales))
    )
    by_code = _fit_robust_regression(bins, overall).select(
        "ratecodeid", "trips", *rates
    )
    return FareModel(
        by_code,
        {
            name: coef * scale
            for name, coef, scale in zip(TARIFF_COLUMNS, overall, scales)
        },
    )


def fare_anomaly_model(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Predict fares from distance, duration and rate code, and write suspicious fares to a review table.

    Every trip with a non-negative fare, a positive distance and a positive duration is scored. Held-out trips
    are excluded from training.
    """
    lake = Lake(spark, lake_root)
    trips = read_table(spark, data_dir, "trips")
    eligible = trips.filter(
        f"fare_amount >= 0 AND trip_distance > 0 AND {DROPOFF} > {PICKUP}"
    )
    eligible = with_duration_minutes(eligible.filter(is_finite(col("trip_distance"))))
    model = fit_fare_model(eligible.filter(~is_held_out("row_no")))
    model = model._replace(by_code=lake.replace("models/fare_tariffs", model.by_code))
    lake.report("fare_tariffs", overall=model.overall)

    scored = model.with_expected_fare(eligible).withColumn(
        "held_out", is_held_out("row_no")
    )
    scored = scored.withColumn("suspicious", is_suspicious(col("expected_fare")))
    lake.replace(
        "review/suspicious_fares",
        scored.filter("suspicious").select(*trips.columns, "expected_fare"),
    )
    return scored.select(
        "row_no", "held_out", "fare_amount", "expected_fare", "suspicious"
    )

"""Imputation of missing or unlisted rate codes from trip pricing.

Trips are binned on a logarithmic grid of fare, distance and duration, and a decision tree is trained on the counts
per cell. This uses every training trip in a single scan and keeps the training set small regardless of trip volume.
"""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    count,
    get,
    lit,
    when,
)

from stewardry.functions.numbers import is_finite, signed_log_bucket
from stewardry.operators.joins import with_exists_flag
from stewardry.operators.learning import (
    SEED,
    repartition_deterministically,
    is_held_out,
)
from stewardry.plans.models.fares import with_duration_minutes
from stewardry.plans.trips.quality import get_allowed_codes
from stewardry.sources.lake import Lake
from stewardry.sources.scratch import materialize_measuring
from stewardry.sources.tables import read_table

# Grid resolution for each measure, in bins per doubling.
_BIN_RESOLUTIONS = {"fare_amount": 16, "trip_distance": 8, "minutes": 1}

# Sentinel below every real bin, so the tree can split off missing values.
_MISSING_BIN = -1_000_000

_CELL_COLUMNS = [*(f"{name}_step" for name in _BIN_RESOLUTIONS), "round_fare"]


def with_grid_cell(trips: DataFrame) -> DataFrame:
    """Add a bin index per measure and a flag for whole-number fares, which are typical of flat and negotiated rates."""

    def bin_index(name: str) -> Column:
        measure = col(name).cast("double")
        return when(
            is_finite(measure), signed_log_bucket(measure, _BIN_RESOLUTIONS[name])
        ).otherwise(_MISSING_BIN)

    round_fare = (col("fare_amount").cast("double") % 1).eqNullSafe(0).cast("int")
    return with_duration_minutes(trips).withColumns(
        {f"{name}_step": bin_index(name) for name in _BIN_RESOLUTIONS}
        | {"round_fare": round_fare}
    )


def _build_features() -> Column:
    """Build the feature vector: cell coordinates plus fare per mile and per minute (differences on a log scale)."""
    fare, miles, minutes = (
        col(f"{name}_step") / resolution
        for name, resolution in _BIN_RESOLUTIONS.items()
    )
    return array_to_vector(
        array(fare, miles, minutes, fare - miles, fare - minutes, "round_fare")
    )


def with_predicted_code(trips: DataFrame, training_trips: DataFrame) -> DataFrame:
    """Add predicted_code, one of the rate codes in ``training_trips``, or null if there is no training data.

    Both inputs must have the columns added by ``with_grid_cell``.
    """
    # Training trips only have listed codes, so the collected set is bounded by the size of the code list.
    cells, metrics = materialize_measuring(
        training_trips.groupBy(*_CELL_COLUMNS, "ratecodeid").count(),
        "cells",
        cells=count("*"),
        codes=collect_set("ratecodeid"),
    )
    codes = sorted(metrics["codes"])
    if len(codes) < 2:
        return trips.withColumn(
            "predicted_code", lit(codes[0] if codes else None).cast("bigint")
        )

    classes = lit(codes).cast("array<bigint>")
    label = (array_position(classes, col("ratecodeid")) - 1).cast("double")
    training_data = repartition_deterministically(
        cells, [*_CELL_COLUMNS, "ratecodeid"], metrics["cells"]
    ).select(
        _build_features().alias("features"),
        label.alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": len(codes)}}
        ),
        "count",
    )
    tree = DecisionTreeClassifier(
        weightCol="count", maxDepth=6, maxBins=128, seed=SEED
    ).fit(training_data)
    predicted_code = get(classes, col("prediction").cast("int")).alias("predicted_code")
    return tree.transform(trips.withColumn("features", _build_features())).select(
        *trips.columns, predicted_code
    )


def ratecode_imputation(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Predict rate codes for trips with a missing or unlisted code, and for held-out trips for validation.

    Predictions are written alongside the original codes, which are left unchanged.
    """
    allowed_codes = get_allowed_codes(
        read_table(spark, data_dir, "code_lists"), "rate_code"
    )
    trips = with_exists_flag(
        read_table(spark, data_dir, "trips"), "ratecodeid", allowed_codes, "labelled"
    )
    trips = with_grid_cell(trips).withColumn(
        "held_out", col("labelled") & is_held_out("row_no")
    )
    scored = with_predicted_code(
        trips.filter("held_out OR NOT labelled"),
        trips.filter("labelled AND NOT held_out"),
    )
    imputed = scored.select("row_no", "ratecodeid", "held_out", "predicted_code")
    return (
        Lake(spark, lake_root)
        .replace("silver/imputed_rate_codes", imputed)
        .drop("ratecodeid")
    )

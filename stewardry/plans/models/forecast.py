"""30-minute glucose forecast based on the current level, its trend and recent carbohydrate intake."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, floor, sequence, when, zeroifnull

from stewardry.functions.times import time_bucket_index, slot_start
from stewardry.operators.learning import LinearModel, is_held_out
from stewardry.plans.glucose.patients import GLUCOSE
from stewardry.plans.glucose.series import read_distinct_foods, read_distinct_readings

SLOT_DURATION = timedelta(minutes=5)
HORIZON_SLOTS = 6

# Lags, in slots, over which the change in glucose is measured.
_TREND_LAGS = (1, 2, 4, 8)

# Boundaries, in slots, of the lookback windows over which carbohydrates are summed.
_MEAL_AGES = (0, 2, 5, 8, 12, 18, 25)

# Each window partition holds one block of a patient's slots, plus the overlap needed for lookback and lookahead.
_SLOTS_PER_BLOCK = 2048

# Regularise towards "no change" with the weight of this many examples, to avoid overfitting small samples.
_PRIOR_EXAMPLES = 100

FEATURES = [
    "glucose",
    *(f"trend_{lag}" for lag in _TREND_LAGS),
    *(f"carbs_{age}" for age in _MEAL_AGES[:-1]),
]


def build_slot_features(readings: DataFrame, foods: DataFrame) -> DataFrame:
    """Build ``FEATURES`` (as of the slot's end) and the future actual for each patient and slot with a reading."""
    # Use integer decigrams so that differences between cumulative sums are exact.
    meals = foods.selectExpr(
        "patientid", "timeof", "bigint(10 * total_carb) AS decigrams"
    )
    slots = (
        readings.unionByName(meals, allowMissingColumns=True)
        .groupBy(
            "patientid", time_bucket_index(col("timeof"), SLOT_DURATION).alias("slot")
        )
        .agg(avg(GLUCOSE).alias("glucose"), F.sum("decigrams").alias("decigrams"))
    )
    slot, glucose = col("slot"), col("glucose")
    window = Window.partitionBy("patientid", "block").orderBy("slot")

    def get_block_index(slot_index: Column) -> Column:
        return floor(slot_index / _SLOTS_PER_BLOCK)

    def compute_cumulative(aggregate: Column, end_offset: int) -> Column:
        return aggregate.over(
            window.rangeBetween(Window.unboundedPreceding, end_offset)
        )

    def compute_trend(lag: int) -> Column:
        is_recent = slot - F.lag(slot, lag).over(window) <= 2 * lag
        return zeroifnull(when(is_recent, glucose - F.lag(glucose, lag).over(window)))

    cumulative_carbs = {
        age: zeroifnull(compute_cumulative(F.sum("decigrams"), -age))
        for age in _MEAL_AGES
    }
    features = {
        **{f"trend_{lag}": compute_trend(lag) for lag in _TREND_LAGS},
        **{
            f"carbs_{min_age}": (cumulative_carbs[min_age] - cumulative_carbs[max_age])
            / 10
            for min_age, max_age in pairwise(_MEAL_AGES)
        },
        "actual": F.max(glucose).over(
            window.rangeBetween(HORIZON_SLOTS, HORIZON_SLOTS)
        ),
    }
    blocks = sequence(
        get_block_index(slot - HORIZON_SLOTS), get_block_index(slot + _MEAL_AGES[-1])
    )
    return (
        slots.withColumn("block", explode(blocks))
        .withColumns(features)
        .filter(glucose.isNotNull() & (col("block") == get_block_index(slot)))
        .select("patientid", "slot", *FEATURES, "actual")
    )


def fit_forecast(slots: DataFrame) -> LinearModel:
    """Fit a ridge regression of the future change in glucose on the features from ``build_slot_features``."""
    examples = slots.dropna(subset="actual").withColumn(
        "change", col("actual") - col("glucose")
    )
    (moments,) = examples.agg(LinearModel.moments(FEATURES, "change")).first()
    return LinearModel.solve(FEATURES, moments, _PRIOR_EXAMPLES)


def glucose_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast glucose 30 minutes ahead for held-out patients, using a regression trained on the other patients.

    Returns one row per held-out patient and five-minute slot with a reading.
    """
    readings = read_distinct_readings(spark, data_dir)
    foods = read_distinct_foods(spark, data_dir)
    held_out = is_held_out("patientid")
    model = fit_forecast(
        build_slot_features(readings.filter(~held_out), foods.filter(~held_out))
    )
    return build_slot_features(
        readings.filter(held_out), foods.filter(held_out)
    ).select(
        "patientid",
        slot_start(col("slot"), SLOT_DURATION).alias("slot_start"),
        "glucose",
        "actual",
        (col("glucose") + model.prediction()).alias("forecast"),
    )

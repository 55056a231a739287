"""Usage counts, master tables and drift monitoring for the vendor, rate and payment codes in trips."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    expr,
    greatest,
    lag,
    lit,
    when,
)

from stewardry.functions.times import week_start
from stewardry.session import run_concurrently
from stewardry.sources.lake import Lake
from stewardry.sources.tables import read_table
from stewardry.sources.versioned import Load

# Maps each code set to the trips column that references it.
CODE_COLUMNS = {
    "vendor": "vendorid",
    "rate_code": "ratecodeid",
    "payment_type": "payment_type",
}

# Maps each published code set to its master table.
CODE_MASTERS = {"vendor": "master/vendors", "payment_type": "master/payment_types"}


def count_code_usage(trips: DataFrame) -> DataFrame:
    """Return code_set, code and trip_count for every non-null code in use."""
    codes = trips.unpivot(
        [],
        [col(column).alias(name) for name, column in CODE_COLUMNS.items()],
        "code_set",
        "code",
    )
    return (
        codes.dropna().groupBy("code_set", "code").agg(count("*").alias("trip_count"))
    )


def publish_code_masters(
    trips: DataFrame, code_lists: DataFrame, lake: Lake, load: Load | None = None
) -> DataFrame:
    """Write the codes in use with their labels, then derive the vendor and payment-type master tables from them."""
    labelled = count_code_usage(trips).join(
        code_lists.withColumn("listed", lit(True)), ["code_set", "code"], "left"
    )
    codes = labelled.selectExpr(
        "code_set", "code", "listed IS NOT NULL AS listed", "label", "trip_count"
    )
    codes = lake.replace("profile/codes_in_use", codes, load)
    masters = {
        table: codes.filter(col("code_set") == name).drop("code_set")
        for name, table in CODE_MASTERS.items()
    }
    run_concurrently(
        lake.spark,
        *(partial(lake.replace, table, df, load) for table, df in masters.items())
    )
    return codes


def master_code_tables(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return all codes used by trips, listed or not, and overwrite the vendor and payment-type master tables."""
    trips = read_table(spark, data_dir, "trips")
    code_lists = read_table(spark, data_dir, "code_lists")
    return publish_code_masters(trips, code_lists, Lake(spark, lake_root))


def trip_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week distribution drift and the number of new codes per load week and code column.

    distance is the total variation distance, from 0 (identical) to 1 (no code in common). Null counts as a code.
    """
    trips = read_table(spark, data_dir, "trips").withColumn(
        "week_start", week_start(col("loaded_at"))
    )
    codes = trips.unpivot(
        "week_start", list(CODE_COLUMNS.values()), "column_name", "code"
    )
    code_counts = codes.groupBy("week_start", "column_name", "code").count()

    weekly_totals = code_counts.groupBy("week_start", "column_name").agg(
        F.sum("count").alias("trip_count")
    )
    last_week_with_trips = lag("week_start").over(
        Window.partitionBy("column_name").orderBy("week_start")
    )
    weekly_totals = weekly_totals.withColumn(
        "follows", last_week_with_trips.eqNullSafe(date_sub("week_start", 7))
    )
    code_window = Window.partitionBy("column_name", "code").orderBy("week_start")
    last_seen = lag("week_start").over(code_window)
    share = expr("count / trip_count")
    previous_share = when(
        last_seen == date_sub("week_start", 7), lag(share).over(code_window)
    ).otherwise(0)
    # Shares sum to 1 in both weeks, so half the sum of absolute differences equals the sum of the positive ones.
    changes = code_counts.join(
        weekly_totals, ["week_start", "column_name"]
    ).withColumns(
        {
            "gain": greatest(share - previous_share, lit(0)),
            "is_new": last_seen.isNull() & col("code").isNotNull(),
        }
    )
    return changes.groupBy("week_start", "column_name", "trip_count").agg(
        expr("IF(bool_or(follows), least(sum(gain), 1), NULL) AS distance"),
        count_if("is_new").alias("new_codes"),
    )

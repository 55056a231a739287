"""Data profiling: column statistics, value frequencies and completeness."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    when,
    xxhash64,
)

from stewardry.functions.numbers import sum_counts
from stewardry.functions.text import concat_true_names


def column_profile(rows: DataFrame) -> DataFrame:
    """Profile each column: column_name, ordinal (1-based), data_type, row_count, non_null and exact distinct_count.

    Columns of the same type are unpivoted to (ordinal, value) pairs and counted together. Each column is thus read
    once and keeps its type, and only its distinct values are shuffled.
    """
    structs_by_type = defaultdict(list)
    for ordinal, (name, dtype) in enumerate(rows.dtypes, start=1):
        structs_by_type[dtype].append(
            struct(lit(ordinal).alias("ordinal"), rows[name].alias("value"))
        )
    frequencies = reduce(
        DataFrame.union,
        (
            rows.select(inline(array(*structs)))
            .groupBy("ordinal", "value")
            .count()
            .select("ordinal", "count", col("value").isNotNull().alias("filled"))
            for structs in structs_by_type.values()
        ),
    )
    # A zero-count placeholder row per column keeps the columns of an empty table in the result.
    placeholders = rows.sparkSession.range(
        1, len(rows.columns) + 1, numPartitions=1
    ).select(col("id").cast("int"), lit(0), lit(False))
    names, dtypes = zip(*rows.dtypes)
    return (
        frequencies.union(placeholders)
        .groupBy("ordinal")
        .agg(
            element_at(lit(list(names)), col("ordinal")).alias("column_name"),
            element_at(lit(list(dtypes)), col("ordinal")).alias("data_type"),
            sum_counts("count").alias("row_count"),
            sum_counts(when(col("filled"), col("count"))).alias("non_null"),
            count_if("filled").alias("distinct_count"),
        )
        .select(
            "column_name",
            "ordinal",
            "data_type",
            "row_count",
            "non_null",
            "distinct_count",
        )
    )


def null_counts(rows: DataFrame) -> DataFrame:
    """Count nulls without shuffling the data. One row per column: column_name, data_type, row_count, null_count."""
    names, dtypes = zip(*rows.dtypes)
    non_null_counts = array(*(count(rows[name]) for name in names))
    counts = rows.agg(count("*").alias("row_count"), non_null_counts.alias("filled"))
    return counts.select("row_count", posexplode("filled")).select(
        get(lit(list(names)), "pos").alias("column_name"),
        get(lit(list(dtypes)), "pos").alias("data_type"),
        "row_count",
        (col("row_count") - col("col")).alias("null_count"),
    )


def row_counts(
    tables: Mapping[str, DataFrame],
    name_column: str = "name",
    count_column: str = "row_count",
) -> DataFrame:
    """Return the name and row count of each table, including empty ones, computed in one job."""
    tagged = reduce(
        DataFrame.union,
        (df.select(lit(i).alias("source")) for i, df in enumerate(tables.values())),
    )
    counts = tagged.agg(
        array(*(count_if(col("source") == i) for i in range(len(tables)))).alias(
            "counts"
        )
    )
    return counts.select(
        explode(map_from_arrays(lit(list(tables)), "counts")).alias(
            name_column, count_column
        )
    )


def value_counts(rows: DataFrame, column: str, count_column: str) -> DataFrame:
    """Count the occurrences of each non-null value of a column, most frequent first."""
    return (
        rows.dropna(subset=column)
        .groupBy(column)
        .agg(count("*").alias(count_column))
        .orderBy(desc(count_column), column)
    )


def count_true(conditions: Sequence[Column]) -> Column:
    """Count the conditions that are true."""
    return reduce(add, (condition.cast("int") for condition in conditions))


def with_completeness(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add filled_fields, completeness (the percentage of ``fields`` that are non-null) and missing_fields."""
    non_null_count = count_true([col(field).isNotNull() for field in fields])
    return rows.withColumns(
        {
            "filled_fields": non_null_count,
            "completeness": non_null_count / len(fields) * 100,
            "missing_fields": concat_true_names(
                {field: col(field).isNull() for field in fields}
            ),
        }
    )


def content_digest(rows: DataFrame, *groups: Column) -> DataFrame:
    """Return row_count and a checksum of all values that is independent of row order, overall or per group."""
    # xxhash64 skips nulls, so hash the null flags too; otherwise a value could move to an adjacent column undetected.
    row_hash = xxhash64(
        *(part for name in rows.columns for part in (rows[name], rows[name].isNull()))
    )
    checksum = F.sum(row_hash.cast("decimal(20,0)"))
    return rows.groupBy(*groups).agg(
        count("*").alias("row_count"), checksum.alias("checksum")
    )


def content_fingerprint(rows: DataFrame) -> str:
    """Return a fingerprint of the rows that is independent of how and when they are stored."""
    row_count, checksum = content_digest(rows).first()
    return f"{row_count} rows {int(checksum or 0) % 2**64:016x}"

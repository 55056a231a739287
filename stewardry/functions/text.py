"""Text standardisation and match keys."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    trim,
    when,
)

# Placeholders that the source files use for missing values.
MISSING_TEXT = ("N/A", "")


def null_if_missing(text: Column) -> Column:
    """Replace the placeholders in ``MISSING_TEXT`` with null, leaving other values unchanged."""
    return when(~text.isin(*MISSING_TEXT), text)


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def has_text(text: Column) -> Column:
    """Return whether the value contains a non-space character; false for null."""
    return coalesce(trim(text) != "", lit(False))


def normalize(text: Column | str) -> Column:
    """Lowercase, keep only letters, 0-9 and spaces, and trim. Null becomes ''.

    Greek sigma has two lowercase forms but one uppercase form, so final sigma is mapped to the regular one.
    """
    lowered = replace(lower(text), lit("ς"), lit("σ"))
    return coalesce(trim(regexp_replace(lowered, r"[^\p{L}0-9 ]", "")), lit(""))


def match_key(*fields: Column | str) -> Column:
    """Concatenate the normalised fields with '|'. Missing fields become '', so field positions never shift."""
    return concat_ws("|", *map(normalize, fields))


def concat_true_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in the given order, or '' if there are none."""
    return concat_ws(
        ",", *(when(condition, lit(name)) for name, condition in conditions.items())
    )


def sql_literal(value: int | str) -> str:
    """Format an integer or string as a Spark SQL literal."""
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in_sql(expression: str, values: Collection[int | str]) -> str:
    """Build a SQL IN predicate for an expression. Unlike ``isin``, this avoids one JVM call per value."""
    return (
        f"{expression} IN ({', '.join(map(sql_literal, sorted(values)))})"
        if values
        else "false"
    )

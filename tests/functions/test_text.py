import pytest
from pyspark.sql.functions import col

from stewardry.functions.text import match_key, normalize, null_if_missing, sql_literal
from tests.comparing import assert_same_rows


def test_normalize_keeps_letters_digits_and_inner_spaces(frame):
    cases = [
        ("  St. Mary's  Quay-2! ", "st marys  quay2"),
        ("Old\tQuay", "oldquay"),
        ("ÉLAN Пристань 𠮷😀", "élan пристань 𠮷"),
        ("٣²", ""),
        ("Οδος", "οδοσ"),
        ("ΟΔΟΣ", "οδοσ"),
        (None, ""),
    ]
    texts = frame("text string", [(text,) for text, _ in cases])
    assert_same_rows(texts.select("text", normalize("text")), cases)


def test_match_key_preserves_position_of_null_fields(frame):
    records = frame("a string, b string", [("X", None), (None, "X"), ("x|y", "z")])
    assert_same_rows(records.select(match_key("a", "b")), [("x|",), ("|x",), ("xy|z",)])


def test_null_if_missing_replaces_only_exact_placeholders(frame):
    texts = frame("text string", [("N/A",), ("",), ("n/a",), (" ",)])
    assert_same_rows(
        texts.select(null_if_missing(col("text"))), [(None,), (None,), ("n/a",), (" ",)]
    )


@pytest.mark.parametrize("value", ["it's", "back\\slash\\", "' OR 1 = 1 --", -7])
def test_sql_literal_round_trips(spark, value):
    assert spark.sql(f"SELECT {sql_literal(value)}").first()[0] == value

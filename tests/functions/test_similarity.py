from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import bit_count, col

from stewardry.functions.similarity import (
    character_bitmask,
    matched_characters,
    wide_character_bitmask,
)
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows

# A small alphabet produces many ties for the longest common substring, where tie-breaking determines the match count.
TEXTS = st.text("abc é😀", max_size=24)
PAIRS = st.lists(st.tuples(TEXTS, TEXTS), min_size=40, max_size=40)
FAST_SETTINGS = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


@FAST_SETTINGS
@given(pairs=PAIRS)
def test_matched_characters_agrees_with_difflib(frame, pairs):
    actual = (
        frame("a string, b string", pairs)
        .coalesce(1)
        .select("*", matched_characters(col("a"), col("b")))
    )
    assert_same_rows(actual, [(a, b, brute_force.matched(a, b)) for a, b in pairs])


@FAST_SETTINGS
@given(pairs=PAIRS)
def test_bitmask_distance_is_lower_bound_on_unmatched_characters(frame, pairs):
    distance_col = bit_count(character_bitmask("a").bitwiseXOR(character_bitmask("b")))
    for a, b, hamming_distance in collect_rows(
        frame("a string, b string", pairs)
        .filter("a != '' AND b != ''")
        .select("*", distance_col)
    ):
        assert hamming_distance <= len(a) + len(b) - 2 * brute_force.matched(a, b)


@FAST_SETTINGS
@given(pairs=PAIRS)
def test_wide_bitmask_distance_is_lower_bound_on_unmatched_characters(frame, pairs):
    texts = frame("a string, b string", pairs).filter("a != '' AND b != ''")
    for a, b, *bitmasks in collect_rows(
        texts.select(
            "*", wide_character_bitmask("a", 3), wide_character_bitmask("b", 3)
        )
    ):
        hamming_distance = sum(((x ^ y) % 2**64).bit_count() for x, y in zip(*bitmasks))
        assert hamming_distance <= len(a) + len(b) - 2 * brute_force.matched(a, b)

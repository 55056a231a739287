"""PII detection and masking using only built-in Spark functions.

A regex finds candidate spans, a validator confirms them, and nearby context words raise or lower their scores.
Everything is computed per row, so there is no shuffle. The patterns use possessive quantifiers and match only at the
start of a run of their characters, which keeps matching linear and avoids stack overflows on texts of any length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from stewardry.llm.corpus import doc_id, text_or_empty
from stewardry.llm.expressions import let, prefix_scan

CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.15

# Context words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)


def _has_digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    return regexp_count(value, lit("[0-9]")).between(min_digits, max_digits)


def _weighted_digit_sum(
    value: Column, weight_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``weight_fn(digit, position)`` over all digits, with 0-based positions counted from the right."""
    digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0).cast("array<int>")
    return aggregate(transform(digits, weight_fn), lit(0), lambda acc, x: acc + x)


def is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn checksum."""

    def luhn_weight(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _has_digit_count_between(value, 13, 19) & (
        _weighted_digit_sum(value, luhn_weight) % 10 == 0
    )


def is_iban(value: Column) -> Column:
    """Check that the value has 15 to 34 characters and passes the IBAN mod-97 checksum.

    The remainder must be 1 after moving the first four characters to the end and mapping A-Z to 10-35.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    characters = regexp_extract_all(
        regexp_replace(value, "^(....)(.*)", "$2$1"), lit("[A-Z0-9]"), 0
    )
    return size(characters).between(15, 34) & (
        aggregate(characters, lit(0), update_remainder) == 1
    )


def is_routing_number(value: Column) -> Column:
    """Validate the ABA routing number checksum: digits with repeating weights 3, 7, 1 must sum to a multiple of 10."""
    return (
        _weighted_digit_sum(
            value, lambda digit, position: digit * lit([1, 7, 3])[position % 3]
        )
        % 10
        == 0
    )


def is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(value: Column) -> Column:
    return _has_digit_count_between(value, 9, 15)


def is_social_security_number(value: Column) -> Column:
    """Check that no part of the SSN is all zeros and that the area number is neither 666 nor above 899."""
    return ~value.rlike("^(000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. A ``fallback`` span is kept only if no other span already covers it."""

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    validator: Callable[[Column], Column] | None = None
    fallback: bool = False


_CARD_WORDS = ("amex", "card", "credit", "debit", "mastercard", "visa")
_PHONE_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")
_BANK_WORDS = ("aba", "account", "bank", "iban", "routing", "transfer")
_TEN_DIGIT_PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"

# These score high enough to pass the default threshold in any context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "email", "mail", "write"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        ("address", "host", "ip", "server"),
        is_ip_address,
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", 0.8, _CARD_WORDS, is_card_number),
    Recognizer("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, _PHONE_WORDS, is_phone_number),
)

# Recognizers that score below the threshold need a context word to pass. The embedded kinds detect a number adjacent
# to another number, where the base patterns would match both as one overlong number.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.8,
        _BANK_WORDS,
        is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        ("security", "social", "ssn", "taxpayer"),
        is_social_security_number,
        fallback=True,
    ),
    Recognizer(
        "routing_number",
        r"(?<!\w)[0-9]{9}(?!\w)",
        0.2,
        _BANK_WORDS,
        is_routing_number,
        fallback=True,
    ),
    Recognizer(
        "embedded_card",
        r"(?<!\w)(?:[2-6][0-9]{12,18}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3})(?!\w)",
        0.6,
        _CARD_WORDS,
        is_card_number,
        fallback=True,
    ),
    Recognizer(
        "embedded_phone",
        r"\+[0-9]{1,3}[ .-]?" + _TEN_DIGIT_PHONE,
        0.6,
        _PHONE_WORDS,
        fallback=True,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w-])" + _TEN_DIGIT_PHONE,
        0.3,
        _PHONE_WORDS,
        fallback=True,
    ),
)
RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS

# Every match of a built-in recognizer contains one of these characters, so one cheap scan rules out most texts.
_PREFILTER_PATTERN = "[0-9@]"


def _candidate_spans(
    text: Column,
    recognizer: Recognizer,
    rank: int,
    length_fn: Callable[[Column], Column],
) -> Column:
    """Return the validated matches of one recognizer. Offsets are prefix sums of the match and gap lengths."""

    def contains_any(context: Column, words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else lit(0)
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context_chars = lit(CONTEXT_CHARACTERS)
            context = concat_ws(
                " ", right(gaps[i], context_chars), left(gaps[i + 1], context_chars)
            )
            score_delta = CONTEXT_BONUS * contains_any(
                context, recognizer.context
            ) - NEGATIVE_CONTEXT_PENALTY * contains_any(context, NEGATIVE_CONTEXT_WORDS)
            match_length = length_fn(matches[i])
            span = struct(
                (end - match_length).alias("start"),
                (-match_length).alias("longest_first"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                lit(recognizer.fallback).alias("fallback"),
                F.round(least(recognizer.score + score_delta, lit(1.0)), 2).alias(
                    "score"
                ),
            )
            return (
                when(recognizer.validator(matches[i]), span)
                if recognizer.validator
                else span
            )

        offset_deltas = transform(
            matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
        )
        return transform(prefix_scan(offset_deltas, add), build_span)

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def _accepted_spans(
    text: Column,
    recognizers: Sequence[Recognizer],
    threshold: float,
    length_fn: Callable[[Column], Column],
) -> Column:
    """Return the spans that meet the threshold, sorted by start. ``covered`` is the maximum end of preceding spans."""

    def drop_covered_fallbacks(spans: Column) -> Column:
        max_ends = prefix_scan(array_prepend(spans["end"], 0), greatest)
        annotated_spans = zip_with(
            spans, max_ends, lambda span, max_end: span.withField("covered", max_end)
        )
        return F.filter(
            annotated_spans,
            lambda span: ~span["fallback"] | (span["end"] > span["covered"]),
        )

    candidates = concat(
        *(
            _candidate_spans(text, recognizer, rank, length_fn)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    spans = let(
        sort_array(F.filter(candidates, lambda span: span["score"] >= threshold)),
        drop_covered_fallbacks,
    )
    may_contain_pii = (
        text.rlike(_PREFILTER_PATTERN)
        if set(recognizers) <= set(RECOGNIZERS)
        else text.isNotNull()
    )
    return when(may_contain_pii, spans).otherwise(array())


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> Column:
    """Return an array of (kind, start, end, score) ordered by recognizer and start, or an empty array for null text.

    Offsets are 0-based code points, and the end is exclusive. Each kind yields its leftmost non-overlapping matches;
    a match that fails validation is dropped and not retried. Spans of different kinds may overlap.
    """
    spans = _accepted_spans(text, recognizers, threshold, length)
    ranked = sort_array(
        transform(
            spans, lambda span: struct(span["rank"].alias("rank"), span.alias("span"))
        )
    )
    fields = ("kind", "start", "end", "score")
    return transform(
        ranked,
        lambda entry: struct(*(entry["span"][name].alias(name) for name in fields)),
    )


def mask_text(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> Column:
    """Replace each PII span with a tag such as ``<EMAIL>``. Overlapping spans share the first tag; null stays null.

    Slicing uses byte offsets, because seeking to a character offset requires a scan from the start of the text.
    """

    def replace_spans(spans: Column, data: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substring(data, start + 1, end - start).cast("string")

        def render_gap_and_tag(span: Column) -> Column:
            return concat(
                slice_text(span["covered"], span["start"]),
                lit("<"),
                upper(span["kind"]),
                lit(">"),
            )

        leading_spans = F.filter(spans, lambda span: span["start"] >= span["covered"])
        suffix = slice_text(coalesce(array_max(spans["end"]), lit(0)), length(data))
        return concat(
            array_join(transform(leading_spans, render_gap_and_tag), ""), suffix
        )

    accepted = _accepted_spans(text, recognizers, threshold, octet_length)
    return let(
        accepted,
        lambda spans: let(text.cast("binary"), lambda data: replace_spans(spans, data)),
    )


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's doc_id and a ``spans`` column with the ``pii_spans`` of its text."""
    return docs.select(
        doc_id(), pii_spans(text_or_empty(), recognizers, threshold).alias("spans")
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Apply ``mask_text`` to the text column of ``docs``, preserving all rows and other columns."""
    return docs.withColumn(
        "text", mask_text(col("text").cast("string"), recognizers, threshold)
    )

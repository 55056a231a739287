"""All addresses and numbers in these tests are synthetic or are published examples that belong to no one."""

import re
from hashlib import sha256
from random import Random

from stewardry.llm.pii import Recognizer, find_pii, mask_pii
from stewardry.llm.queries import personal_data_spans
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.documents import make_documents, read_corpus


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_luhn_valid(match: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19 and is_luhn_valid(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def assert_base_spans_match_reference(spark, data_dir):
    expected = []
    for doc in read_corpus(data_dir):
        spans = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, doc.text)
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        ]
        expected.append(
            (
                doc.doc_id,
                *map(len, spans),
                sha256(",".join(sum(spans, [])).encode()).hexdigest(),
            )
        )
    actual = collect_rows(personal_data_spans(spark, data_dir))
    assert_same_rows([row[:6] for row in actual], expected)
    for row in actual:
        assert (
            sha256(",".join(row.spans.split(",")[: sum(row[1:5])]).encode()).hexdigest()
            == row.base_sha256
        )


def test_base_spans_match_reference_regexes(spark, any_corpus_dir):
    assert_base_spans_match_reference(spark, any_corpus_dir)


def test_base_spans_match_reference_regexes_for_adjacent_matches(spark, corpus_folder):
    fragments = [
        "a@b.c",
        "_x@y-z.w.",
        "1.2.3.4",
        "0255",
        "256",
        "4111 1111-1111 1111",
        "+1 (202) 555-0143",
        "order ",
    ]
    fragments += [*"@.+- 7%é😀\n", "0000000000000"]
    rng = Random(3)
    texts = ("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500))
    assert_base_spans_match_reference(spark, corpus_folder(make_documents(texts)))


def test_handles_long_character_runs_and_many_spans(corpus):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 150_000,
        "+1" + " " * 300_000,
        "é a@b.c" * 30_000,
    ]
    docs = corpus(make_documents(texts))
    assert_same_rows(
        find_pii(docs).selectExpr("doc_id", "size(spans)"),
        enumerate([0, 0, 1, 0, 30_000]),
    )
    assert mask_pii(docs).where("doc_id = 4").first().text == "é <EMAIL>" * 30_000


def test_masking_depends_on_checksums_and_context(corpus):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay <IBAN> now",
        "pay GB83 WEST 1234 5698 7654 31 now": None,
        "DE89370400440532013000": "<IBAN>",
        "SSN: 078-05-1120": "SSN: <SSN>",
        "part 078-05-1120": None,
        "SSN: 666-05-1120": None,
        "routing 123456780": "routing <ROUTING_NUMBER>",
        "routing 123456789": None,
        "routing order 123456780": None,
        "call (202) 555-0143": "call <LOCAL_PHONE>",
        "item 202-555-0143": None,
        "4111111111111112 4111111111111111": "4111111111111112 <EMBEDDED_CARD>",
        "+1 (202) 555-0143 4111111111111111": "<EMBEDDED_PHONE> <EMBEDDED_CARD>",
        "😀é ann@10.0.0.1 and 10.0.0.2ü 10.0.0.256": "😀é <EMAIL> and <IP>ü 10.0.0.256",
        "10.0.0.4 111111111111111 end": "<IP> end",
        "": None,
        None: None,
    }
    docs = corpus(make_documents(cases))
    masked_df = mask_pii(docs)
    assert masked_df.dtypes == docs.dtypes
    assert_same_rows(
        masked_df.select("doc_id", "text"),
        enumerate(after or before for before, after in cases.items()),
    )
    assert not any(
        operator in get_physical_plan(masked_df)
        for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_context_words_raise_or_lower_score(corpus):
    texts = [
        "1.2.3.4",
        "server 1.2.3.4",
        "1.2.3.4 is the version",
        f"server{' ' * 50}1.2.3.4",
    ]
    scores = find_pii(corpus(make_documents(texts))).selectExpr(
        "doc_id", "spans[0].score"
    )
    assert_same_rows(scores, enumerate([0.7, 1.0, 0.55, 0.7]))


def test_custom_recognizer_matches_text_without_digits(corpus):
    recognizers = [Recognizer("name", r"Dr\. [A-Z][a-z]+", 0.6, ())]
    assert (
        mask_pii(corpus(make_documents(["ask Dr. Nobody"])), recognizers).first().text
        == "ask <NAME>"
    )

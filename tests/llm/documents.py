"""Small test corpora. All texts, addresses and numbers are synthetic."""

from collections import namedtuple
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

Document = namedtuple("Document", "doc_id text lang source", defaults=("en", "web"))

# Column names the operators use internally. Every test corpus includes them as extra columns to catch name collisions.
CLASHING_NAMES = (
    "anchor bucket copies count data depth fingerprint found group hash held_out ids key leaks length mask offset "
    "original page place queue rank row score slice slot spans start terms trains turn"
).split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it st".split(),
    "fi": "ää kk ss ii uu lla ssa ne yö ki va jä ko mi nen tä".split(),
    "el": "κα το να ου ης με στ πο λη ερ ια ων".split(),
}


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_documents(texts: Iterable[str | None]) -> list[Document]:
    return [Document(i, text) for i, text in enumerate(texts)]


_SHARED_TEXT = generate_text("shared", 120)
EDGE_CASE_DOCUMENTS = [
    Document(None, generate_text("no id", 150)),
    Document(None, None, None, None),
    Document(-(2**63) + 1, ""),
    Document(2**63 - 1, " \t\r\n\x0b\x0c "),
    Document(0, "word"),
    Document(1, "Three  short\nWORDS", None),
    *[Document(2, generate_text("repeated row", 140))] * 3,
    Document(3, generate_text("one id", 90), source=None),
    Document(3, generate_text("two texts", 90), source="books"),
    Document(
        4, "É ǅ İ ß x\u0085y z\x1c ́e 漢字 😀 \x00 it's   ~ <|endoftext|> \n \nend "
    ),
    Document(5, "12345 !!! 678"),
    Document(6, generate_text("long", 70_000), source="books"),
    Document(7, "a" * 3000),
    Document(8, "Ed " * 150),
    Document(9, f"{generate_text(9, 40)} {_SHARED_TEXT} {generate_text(10, 40)}"),
    Document(10, f"{_SHARED_TEXT} {generate_text(11, 60)}"),
    Document(11, _SHARED_TEXT),
    Document(12, _SHARED_TEXT),
    Document(13, generate_text(13, 200, "fi"), "fi", "news"),
    Document(14, generate_text(14, 200, "el"), "el", "news"),
    Document(
        15,
        "😀 write to ann.lee@mail.example.org or call +1 (202) 555-0143 from 10.0.0.7",
    ),
]


def write_corpus(
    data_dir: Path, docs: Sequence[Document], items: Sequence[tuple] = ()
) -> str:
    """Write documents and benchmark items (item_id, text) to a data directory and return its path."""
    types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = {
        name: pa.array([getattr(doc, name) for doc in docs], dtype)
        for name, dtype in types.items()
    }
    columns["n_chars"] = pa.array(
        [None if doc.text is None else len(doc.text) for doc in docs], pa.int64()
    )
    columns |= {
        name: pa.array([name] * len(docs), pa.string()) for name in CLASHING_NAMES
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    benchmark = pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


def read_corpus(data_dir: str) -> list[Document]:
    """Read the documents in a data directory, replacing null text with an empty string."""
    rows = pq.read_table(
        Path(data_dir, "documents.parquet"), columns=list(Document._fields)
    ).to_pylist()
    return [Document(**row | {"text": row["text"] or ""}) for row in rows]

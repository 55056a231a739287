"""Tokenize text with a given vocabulary using the ``tokenizers`` library."""

import os
from collections.abc import Iterable
from itertools import batched
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stewardry.llm.arrays import as_binary, decode_utf8, from_binary
from stewardry.llm.corpus import shared
from stewardry.sources.files import HadoopFileSystem, join

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_REMEMBERED_BYTES = 16 << 20

# Byte classes used to detect word boundaries. _IN_WIDE_SPACE marks the second-to-last byte of non-ASCII whitespace.
_SPACE = 1
_LETTER = 2
_MARK = 4
_IN_WIDE_SPACE = 8
_CHARACTER_CLASSES = {
    _SPACE: whitespace,
    _LETTER: ascii_letters,
    _MARK: ",.;:!?",
    _IN_WIDE_SPACE: "\x80\x81\x9a\xc2",
}
_BYTE_CLASSES = bytes(
    sum(flag for flag, chars in _CHARACTER_CLASSES.items() if chr(byte) in chars)
    for byte in range(256)
)

# A rare word inserted between words encoded in a single call, so that their token ids can be split afterwards.
_SEPARATOR = " ~"

# Word-by-word encoding is enabled only if it matches whole-text encoding on these texts.
_PROBE_TEXTS = (
    "It's one of the 1,234 so-called  Tests (of é, ß and 漢字).\n\n In\ta row: no.com!\n",
    " a   b ",
    "",
)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the local directory ``$TOKENIZER_DIR``."""
    if folder is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return join(
        folder or f"file://{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}", name
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word starts: bytes where whitespace begins or punctuation follows an ASCII letter."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    current = byte_classes[2:]
    previous = byte_classes[1:-1]
    follows_space = (previous & _SPACE | byte_classes[:-2] & _IN_WIDE_SPACE) != 0
    is_start = np.zeros(len(data) + 1, bool)
    is_start[2:-1] = (current == _SPACE) & ~follows_space | (current == _MARK) & (
        previous == _LETTER
    )
    return is_start


class Encoder:
    """Encodes texts without adding special tokens. Special-token strings in the input are treated as ordinary text.

    Byte-level vocabularies never merge across word boundaries, so each distinct word is encoded once and stored in a
    size-limited cache. This produces the same ids as encoding the whole text, several times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._known_words = self._known_ids = pa.array([], pa.binary())
        (self._divider,) = self._whole([_SEPARATOR])
        probes = pa.array(_PROBE_TEXTS, pa.binary())
        self.goes_by_word = bool(self._divider) and self._by_word(
            probes
        ).to_pylist() == self._whole(_PROBE_TEXTS)

    def __reduce__(self):
        return type(self), (self._definition,)

    def encode(self, texts: pa.Array, end_id: int) -> list[bytes]:
        """Encode each UTF-8 text and append ``end_id``, returning the ids as the raw bytes of a ``dtype`` array."""
        encoded = (
            self._by_word(texts).to_pylist()
            if self.goes_by_word
            else self._whole(decode_utf8(texts))
        )
        end_token = np.array(end_id, self.dtype).tobytes()
        return [ids + end_token for ids in encoded]

    def _whole(self, texts: Iterable[str]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return [np.array(encoding.ids, self.dtype).tobytes() for encoding in encodings]

    def _by_word(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = from_binary(texts, np.uint8)
        is_boundary = _word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = as_binary(data, word_offsets).dictionary_encode()
        ids, id_offsets = from_binary(
            self._ids_of(words.dictionary).take(words.indices), np.uint8
        )
        return as_binary(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses.

        Cached words are looked up in ``words``, rather than the reverse, because that builds the smaller hash table.
        """
        match_indices = pc.index_in(self._known_words, words)
        cache_hits = match_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        new_ids = pa.array(
            self._encode_words(decode_utf8(words.take(cache_misses))), pa.binary()
        )
        ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        if self._known_words.nbytes < _REMEMBERED_BYTES:
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(cache_misses)]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.concatenate((cache_hits, cache_misses))))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, batching those that start with a space or newline unless one of them contains the separator."""
        ids_by_word = {}
        for batch in batched((word for word in words if word[0] in " \n"), 200):
            (data,) = self._whole([_SEPARATOR.join(batch) + _SEPARATOR])
            ids = np.frombuffer(data, self.dtype)
            ends = ((np.flatnonzero(ids == ids[-1]) + 1) * ids.itemsize).tolist()
            if len(ends) == len(batch):
                ids_by_word.update(
                    zip(
                        batch,
                        [
                            data[start : end - len(self._divider)]
                            for start, end in zip([0, *ends], ends)
                        ],
                    )
                )
        return [
            ids_by_word[word] if word in ids_by_word else self._whole([word])[0]
            for word in words
        ]


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> tuple[Broadcast, np.dtype]:
    """Return a broadcast encoder for a vocabulary file, which workers reuse across tasks, and its token id dtype."""
    encoder = Encoder(HadoopFileSystem(spark, path).read_text(path))
    if not 0 <= end_id < encoder.vocabulary_size:
        raise ValueError(
            f"end_id {end_id} is not among the {encoder.vocabulary_size} ids of {path}"
        )
    return shared(spark, encoder), encoder.dtype

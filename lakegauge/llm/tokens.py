"""Turn documents into token ids, cut into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator, Sequence
from itertools import batched, chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lakegauge.llm.batches import (
    iter_text_chunks,
    map_batches,
    cache_per_worker,
    sanitise_text,
)
from lakegauge.llm.text import split_words

CHUNK_BYTES = 1 << 21
ENCODE_BATCH_SIZE = 256

# A worker remembers the first so many short words that it meets, which include all frequent ones.
MAX_REMEMBERED, LONGEST_REMEMBERED = 340_000, 12

# A tokenizer may be given single words if that changes nothing for this text.
PROBE_TEXT = " Two  WORDS,\tit's\r\nMore...\x0b1!\x0c2 Éa?) x#y "


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Give ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for each piece of each text.

    A document is its ids followed by ``end_id``, so a null or empty text is one piece of length 1.
    Only a document of more than ``max_length`` ids is cut, into full pieces and a rest. ``ids``
    holds little-endian unsigned 32-bit numbers. Every row is a document, whatever its id, and
    other columns are dropped. Executors are sent the tokenizer and need not see its file.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = cache_per_worker(docs.sparkSession, _Encoder, definition)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, doc_ids in iter_text_chunks(
                batch["text"], batch["doc_id"], size=CHUNK_BYTES
            ):
                ids, counts = encoder().encode(texts)
                ended = np.insert(ids, np.cumsum(counts), end_id)
                yield _split_token_ids(doc_ids, ended, counts + 1, max_length)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return map_batches(
        docs.select("doc_id", sanitise_text().alias("text")), tokenize, fields
    )


class _Encoder:
    """Encodes each different word only once, where the tokenizer ignores case and white space."""

    def __init__(self, definition: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        probed = _normalise_for_encoding(pa.array([PROBE_TEXT]))[0].as_py().split()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._by_word = suffix and self._each([PROBE_TEXT]) == [
            b"".join(self._each(probed))
        ]
        if self._by_word:
            vocabulary = self._tokenizer.get_vocab()
            self._is_end = np.zeros(max(vocabulary.values()) + 1, bool)
            self._is_end[
                [n for token, n in vocabulary.items() if token.endswith(suffix)]
            ] = True
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has."""
        whole = self._must_stay_whole(texts)
        words, owners = split_words(
            _normalise_for_encoding(pc.if_else(whole, "", texts))
        )
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = self._words(different) + self._each(texts.filter(whole).to_pylist())
        places = np.searchsorted(owners, np.flatnonzero(whole))
        order = np.insert(
            words.indices.to_numpy(), places, range(len(different), len(encoded))
        )
        owners = np.insert(owners, places, np.flatnonzero(whole))
        lists = _to_list_array(encoded).take(order)
        counts = np.bincount(owners, lists.value_lengths().to_numpy(), len(texts))
        return lists.flatten().to_numpy(), counts.astype(np.int64)

    def _must_stay_whole(self, texts: pa.Array) -> np.ndarray:
        """Special tokens are found before the case is dropped, so their texts stay whole."""
        special = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if not (self._by_word and special):
            return np.full(len(texts), not self._by_word)
        found = pc.match_substring_regex(
            texts, "|".join(map(re.escape, special)), ignore_case=True
        )
        return found.to_numpy(zero_copy_only=False)

    def _words(self, words: list[str]) -> list[bytes]:
        found = list(map(self._remembered.get, words))
        unknown = [word for word, ids in zip(words, found) if ids is None]
        others = [word for word in unknown if not word.isalpha()]
        new = dict(zip(others, self._each(others)))
        for run in batched(filter(str.isalpha, unknown), ENCODE_BATCH_SIZE):
            new.update(zip(run, self._run(run)))
        short = (word for word in unknown if len(word) <= LONGEST_REMEMBERED)
        for word in islice(short, MAX_REMEMBERED - len(self._remembered)):
            self._remembered[word] = new[word]
        return [new[word] if ids is None else ids for word, ids in zip(words, found)]

    def _run(self, words: Sequence[str]) -> list[bytes]:
        """Encode words of letters as one text, which is faster, and part the ids at word ends."""
        (ids,) = self._each([" ".join(words)])
        ends = 4 * (np.flatnonzero(self._is_end[np.frombuffer(ids, "<u4")]) + 1)
        if len(ends) != len(words):
            return self._each(words)
        return [ids[start:end] for start, end in pairwise([0, *ends.tolist()])]

    def _each(self, texts: Sequence[str]) -> list[bytes]:
        encoded = chain.from_iterable(
            self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            for some in batched(texts, ENCODE_BATCH_SIZE)
        )
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in encoded]


def _to_list_array(encoded: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32) // 4
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), "<u4"))


def _normalise_for_encoding(texts: pa.Array) -> pa.Array:
    """Texts with fewer different words: A to Z in lower case, and punctuation parted from letters.

    A capital stays if a non-ASCII character follows, since it may combine with that as an accent.
    """

    def among(characters: str, values: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(256), list(characters.encode()))[values]

    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join([*encoded, b" "]), np.uint8).copy()
    data[:-1][among(string.ascii_uppercase, data[:-1]) & (data[1:] < 128)] += 32
    marks = np.flatnonzero(among(".,;:!?#$%&*)", data))
    gaps = marks[among(string.ascii_lowercase, data[marks - 1])]
    offsets = np.cumsum([0, *map(len, encoded)])
    offsets = (offsets + np.searchsorted(gaps, offsets)).astype(np.int32)
    buffers = map(pa.py_buffer, (offsets, np.insert(data, gaps, ord(" "))))
    return pa.StringArray.from_buffers(len(texts), *buffers)


def _split_token_ids(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-counts // max_length)
    owners = np.repeat(np.arange(len(counts)), n_pieces)
    pieces = np.arange(len(owners)) - (np.cumsum(n_pieces) - n_pieces)[owners]
    lengths = np.minimum(counts[owners] - pieces * max_length, max_length)
    parts = np.split(ids.astype("<u4", copy=False), np.cumsum(lengths)[:-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(owners),
            "piece": pieces.astype(np.int32),
            "start": pieces * max_length,
            "length": lengths,
            "ids": pa.array([part.tobytes() for part in parts], pa.binary()),
        }
    )

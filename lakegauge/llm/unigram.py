"""Baseline unigram language model with add-one smoothing and an unbounded vocabulary.

A bounded set of the most frequent words, which cover most tokens, is looked up map-side. Only the
remaining rare words are shuffled to join with their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.batches import iter_text_chunks, map_batches, rebatch, sanitise_text
from lakegauge.llm.text import GOLDEN_RATIO_64, normalise_texts
from lakegauge.operators.joins import lookup_join
from lakegauge.sources.scratch import materialize

COUNT_BATCH_BYTES = 1 << 24
MAX_FREQUENT_WORD_LENGTH = 64

PARTIAL_SCORE_FIELDS = (
    "n_tokens long, n_known long, base_score double, rare_words array<binary>"
)


@dataclass(frozen=True)
class UnigramModel:
    """``counts`` holds the count ``n`` of each unhashed ``word``; ``frequent`` is sent to tasks."""

    counts: DataFrame
    frequent: pa.Table
    n_tokens: int
    n_different: int


def fit_unigrams(docs: DataFrame, max_frequent: int = 1_000_000) -> UnigramModel:
    """Fit word counts on ASCII-lowercased text, including one end token per document."""
    partial_counts = map_batches(
        docs.select(sanitise_text()), _count_words, "word binary, n long"
    )
    # Counts are pre-aggregated in each task, so repartition first to skip a redundant map-side sum.
    counts = materialize(
        partial_counts.repartition("word").groupBy("word").agg(F.sum("n").alias("n"))
    )
    # Safe to collect: N tokens have fewer than sqrt(2 N) distinct word frequencies.
    histogram = counts.groupBy("n").count().toArrow()
    freqs, n_words = (
        col.to_numpy() for col in histogram.sort_by([("n", "descending")])
    )
    rare_threshold = int(freqs[np.cumsum(n_words) > max_frequent].max(initial=0))
    is_short = F.octet_length("word") <= MAX_FREQUENT_WORD_LENGTH
    frequent = counts.filter((F.col("n") > rare_threshold) & is_short).toArrow()
    return UnigramModel(counts, frequent, int(freqs @ n_words), int(n_words.sum()))


class FrequentWords:
    """Hash table of frequent words. On a collision, the less frequent word is treated as rare."""

    def __init__(self, frequent: pa.Table) -> None:
        sentinel = pa.table({"word": [b""], "n": [0]}, frequent.schema)
        table = pa.concat_tables([sentinel, frequent]).sort_by("n")
        self._words = table["word"].cast(pa.binary()).combine_chunks()
        self._logs = np.log10(table["n"].to_numpy() + 1)
        self._rows = np.zeros(4 << len(table).bit_length(), np.int32)
        np.maximum.at(
            self._rows, self._slots(self._words), np.arange(len(table), dtype=np.int32)
        )

    def score(self, texts: pa.Array) -> dict[str, object]:
        """Return ``PARTIAL_SCORE_FIELDS`` per text, scoring frequent words and listing the rest."""
        tokens, text_offsets = _tokenize(texts)
        row_indices = self._rows.take(self._slots(tokens))
        row_indices *= pc.equal(self._words.take(row_indices), tokens).to_numpy(
            zero_copy_only=False
        )
        rare_indices = np.flatnonzero(row_indices == 0)
        rare_offsets = np.searchsorted(rare_indices, text_offsets).astype(np.int32)
        return {
            "n_tokens": np.diff(text_offsets),
            "n_known": np.diff(text_offsets - rare_offsets),
            "base_score": np.add.reduceat(
                self._logs.take(row_indices), text_offsets[:-1]
            ),
            "rare_words": pa.ListArray.from_arrays(
                rare_offsets, tokens.take(rare_indices)
            ),
        }

    def _slots(self, words: pa.BinaryArray) -> np.ndarray:
        """Compute each word's slot from a fast hash of its first and last eight bytes."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(words) + 1)
        byte_windows = np.ndarray(
            len(data) + 1, "<u8", data.to_pybytes() + bytes(8), strides=1
        )
        starts, lengths = offsets[:-1], np.diff(offsets)
        head = byte_windows[starts] << (64 - 8 * lengths).clip(0).astype(np.uint64)
        tail = byte_windows[starts + (lengths - 8).clip(0)] * (lengths > 8)
        hashes = head * np.uint64(GOLDEN_RATIO_64) + tail
        return (hashes ^ hashes >> 32) * np.uint64(GOLDEN_RATIO_64) >> 65 - len(
            self._rows
        ).bit_length()


def score_rare_words(partial_scores: DataFrame, model: UnigramModel) -> DataFrame:
    """Finalise ``n_known`` and ``base_score`` for rows with the ``PARTIAL_SCORE_FIELDS``."""
    row = F.struct("*").dropFields("rare_words").alias("row")
    indexed = materialize(
        partial_scores.select(
            F.monotonically_increasing_id().alias("id"), "rare_words", row
        )
    )
    words = indexed.select("id", F.explode("rare_words").alias("word"))
    known_words = lookup_join(words, model.counts, ["word"], "inner")
    rare_totals = known_words.groupBy("id").agg(
        F.count("*").alias("n_known"), F.sum(F.log10(F.col("n") + 1)).alias("logs")
    )
    log_denominator = F.log10(F.lit(float(model.n_tokens + model.n_different + 1)))
    score = (
        F.col("row.base_score")
        + F.zeroifnull("logs")
        - F.col("row.n_tokens") * log_denominator
    )
    scored_row = (
        F.col("row")
        .withField("n_known", F.col("row.n_known") + F.zeroifnull("n_known"))
        .withField("base_score", score)
    )
    return (
        indexed.join(rare_totals, "id", "left")
        .select(scored_row.alias("row"))
        .select("row.*")
    )


def _tokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat token array and each text's start offset in it, plus a final end offset."""
    stream = np.frombuffer(b"".join(normalise_texts(texts)), np.uint8)
    token_ends = np.flatnonzero((stream == 32) | (stream == 10))
    buffers = [
        None,
        pa.py_buffer(np.append(0, token_ends + 1).astype(np.int32)),
        pa.py_buffer(stream),
    ]
    text_offsets = np.append(0, np.flatnonzero(stream[token_ends] == 10) + 1)
    return pa.Array.from_buffers(pa.binary(), len(token_ends), buffers), text_offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_counts = (
        pa.record_batch(_tokenize(texts)[0].value_counts().flatten(), ["word", "n"])
        for batch in batches
        for (texts,) in iter_text_chunks(batch[0], size=COUNT_BATCH_BYTES)
    )
    for combined in rebatch(chunk_counts, COUNT_BATCH_BYTES, COUNT_BATCH_BYTES):
        words = combined["word"].chunk(0).dictionary_encode()
        counts = np.bincount(words.indices.to_numpy(), combined["n"].to_numpy())
        yield pa.record_batch({"word": words.dictionary, "n": counts.astype(np.int64)})
    pa.default_memory_pool().release_unused()

"""Encode text contexts as phrases, which are far more compact than one hash per byte.

A phrase consists of a ``root``, which identifies a context, and a ``tail`` of the bytes that
follow it. The context of each tail byte is the root plus the preceding tail bytes. Short contexts
are frequent, so each is its own root with single-byte tails. For longer contexts, the tail is the
remainder of the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakegauge.llm.text import GOLDEN_RATIO_64

N_CONTEXTS = 4
N_GATES = 8

# Approximate number of text bytes whose odds are expanded at a time.
CHUNK_BYTES = 1 << 16

# Log2 of the maximum size of the hash tables that detect repeated strings and byte 5-grams.
RECENT_BITS = 20

# Prepended to each text so that contexts never cross text boundaries.
START_PADDING = b"\n" * 4

# A root is a context type tag followed by the context bytes, or their 56-bit hash for a long word.
TWO_BYTES = 1
FOUR_BYTES = 2
WORD = 3
WORD_PAIR = 4


class Contexts:
    """The distinct phrases in a batch of encoded texts, exposed as ``keys`` sorted by ``shards``.

    The keys do not depend on the order of the texts.
    """

    def __init__(self, texts: list[bytes], n_shards: int = 1) -> None:
        self._sizes = np.array([len(text) for text in texts])
        ngrams, self._gram_ids = _encode_byte_ngrams(texts)
        words, ids = _words(texts)
        self._words = words
        n_bits = len(words).bit_length()
        bigrams, bigram_ids = _dictionary_encode(ids[:-1] << n_bits | ids[1:])

        # ``_uses`` maps every token to its two word n-grams: one unigram and one bigram.
        self._uses = np.array([ids[1:], bigram_ids + len(words)], np.int32)
        word_ids = np.append(np.arange(len(words)), bigrams & (1 << n_bits) - 1)
        prev_word_ids = np.append(np.full(len(words), len(words)), bigrams >> n_bits)
        sizes = byte_lengths(words)
        prefixes = heads(sliding_uint64_windows(words), sizes_to_offsets(sizes)) >> 32
        roots = np.append(_compute_bigram_roots(words, prefixes), np.uint64(WORD)).take(
            prev_word_ids
        )
        n_short = np.append((5 - sizes).clip(0), np.int32(4)).take(prev_word_ids)
        sizes = sizes.take(word_ids)
        self._n_short = np.minimum(n_short, sizes)
        self._n_rest = sizes - self._n_short

        # Adjacent word n-grams usually have the same prefix, so they share short-context bytes.
        self._short = short_ids = np.flatnonzero(self._n_short > 0)
        n_short = self._n_short.take(short_ids)
        roots[short_ids] = extended = _extend_roots(
            roots.take(short_ids), prefixes.take(word_ids.take(short_ids)), n_short
        )
        self._alike = find_run_boundaries(extended)
        self._n_begun = prefix_sizes = n_short.take(self._alike[:-1])
        prefix_roots = extended.take(self._alike[:-1]).repeat(prefix_sizes)
        byte_phrases = [
            ngrams & 0xFFFFFF | TWO_BYTES << 24,
            ngrams | FOUR_BYTES << 40,
            prefix_roots
            >> (-8 * ranges(1 - prefix_sizes, prefix_sizes)).view(np.uint64),
        ]
        self._singles, self._single_ids = _dictionary_encode(
            np.concatenate(byte_phrases)
        )
        self._long = np.flatnonzero(self._n_rest > 0)
        self._long_words = word_ids.take(self._long).astype(np.int32)
        self._roots = np.append(self._singles >> 8, roots.take(self._long))

        bounds = find_run_boundaries(self._roots)
        shards = positions(self._roots.take(bounds[:-1])) * n_shards >> 32
        shards = shards.astype(np.min_scalar_type(n_shards))
        order = np.argsort(shards, kind="stable")
        n_keys = np.diff(bounds).take(order)
        self._order = ranges(bounds.take(order), n_keys)
        self.shards = shards.take(order).repeat(n_keys)

    @cached_property
    def keys(self) -> pa.RecordBatch:
        """Each phrase's ``root`` and ``tail``. Built lazily, as predictions do not need them."""
        prefix_sizes = self._n_short.take(self._long).astype(np.int64)
        suffix_ids = 256 + prefix_sizes * len(self._words) + self._long_words
        tails = np.append(self._singles.astype(np.uint8), suffix_ids)
        tail_lookup = [pa.array([bytes([byte]) for byte in range(256)]), self._words]
        tail_lookup += [
            pc.binary_replace_slice(self._words, 0, n, b"") for n in range(1, 5)
        ]
        tails = pa.concat_arrays(tail_lookup).take(tails.take(self._order))
        return pa.record_batch({"root": self._roots.take(self._order), "tail": tails})

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each key in the texts."""
        ngram_counts = np.bincount(self._gram_ids)
        word_ngram_counts = np.bincount(
            self._uses.ravel(), minlength=len(self._n_short)
        )
        prefix_counts = np.add.reduceat(
            word_ngram_counts.take(self._short), self._alike[:-1]
        ).repeat(self._n_begun)
        byte_phrase_counts = np.bincount(
            self._single_ids, np.r_[ngram_counts, ngram_counts, prefix_counts]
        )
        return np.append(
            byte_phrase_counts.astype(np.int64), word_ngram_counts.take(self._long)
        ).take(self._order)

    def predictions(self, odds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the results of ``each_prediction`` as a list."""
        return list(self.each_prediction(odds))

    def each_prediction(
        self, odds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(odds, gates)`` for each text, given the odds of the keys' tail bytes.

        The yielded odds are indexed by context, byte and bit. A byte's mixer gate is its position
        within its word.
        """
        odds = odds.ravel().view(np.uint64)
        starts = np.empty(len(self._order), np.int64)
        key_sizes = np.append(
            np.ones(len(self._singles), np.int32), self._n_rest.take(self._long)
        )
        starts[self._order] = sizes_to_offsets(key_sizes.take(self._order))[:-1]
        byte_odds = odds.take(starts[: len(self._singles)]).take(self._single_ids)
        n_odds = len(odds)
        n_ngrams = (len(byte_odds) - self._n_begun.sum()) // 2
        odds = np.append(odds, byte_odds[2 * n_ngrams :])

        # A word n-gram's odds form two runs: its short-context prefix and the remaining suffix.
        runs = np.zeros((len(self._n_short), 2, 2), np.min_scalar_type(-len(odds) - 1))
        prefix_starts = n_odds + sizes_to_offsets(self._n_begun)[:-1]
        runs[:, 0, 0][self._short] = prefix_starts.repeat(np.diff(self._alike))
        runs[:, 1, 0][self._long] = starts[len(self._singles) :]
        runs[:, 0, 1], runs[:, 1, 1] = self._n_short, self._n_rest
        word_odds = odds.take(ranges(*runs[: len(self._words)].reshape(-1, 2).T))
        word_starts = sizes_to_offsets(byte_lengths(self._words))
        sizes = byte_lengths(self._words).take(self._uses[0])
        text_offsets = sizes_to_offsets(self._sizes)
        token_bounds = sizes_to_offsets(sizes).searchsorted(text_offsets)
        for first, last in spans(text_offsets[1:] // CHUNK_BYTES):
            tokens = slice(token_bounds[first], token_bounds[last])
            (word_ids, bigram_ids), byte_positions = self._uses[:, tokens], ranges(
                0, sizes[tokens]
            )
            ngram_ids = self._gram_ids[text_offsets[first] : text_offsets[last]].astype(
                np.intp
            )
            chunk_odds = np.empty((N_CONTEXTS, len(ngram_ids)), np.uint64)
            byte_odds.take(ngram_ids, out=chunk_odds[0], mode="clip")
            byte_odds[n_ngrams:].take(ngram_ids, out=chunk_odds[1], mode="clip")
            word_byte_indices = (
                word_starts.take(word_ids).repeat(sizes[tokens]) + byte_positions
            )
            word_odds.take(word_byte_indices, out=chunk_odds[2], mode="clip")
            odds.take(
                ranges(*runs.take(bigram_ids, 0).reshape(-1, 2).T),
                out=chunk_odds[3],
                mode="clip",
            )
            chunk_odds = chunk_odds.view(np.int8).reshape(N_CONTEXTS, len(ngram_ids), 8)
            gates = byte_positions.clip(0, N_GATES - 1)
            for start, end in pairwise(
                (text_offsets[first : last + 1] - text_offsets[first]).tolist()
            ):
                yield chunk_odds[:, start:end], gates[start:end]


def positions(roots: np.ndarray) -> np.ndarray:
    """Hash each root to a uniform 32-bit value. Shards and their parts are ranges of this hash."""
    return (_hash_in_place(roots.copy()) >> 32).view(np.int64)


def byte_lengths(strings: pa.BinaryArray) -> np.ndarray:
    return pc.binary_length(strings).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments of these sizes, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    indices = (starts - offsets[:-1]).repeat(sizes)
    indices += np.arange(offsets[-1])
    return indices


def concat_bytes(strings: pa.BinaryArray) -> np.ndarray:
    """Return the concatenated bytes of the strings."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]


def sliding_uint64_windows(strings: pa.BinaryArray) -> np.ndarray:
    """Return the 8 bytes at each offset of the concatenated strings as a big-endian uint64."""
    stream = concat_bytes(strings)
    return np.ndarray(len(stream), ">u8", stream.tobytes() + bytes(7), strides=1)


def heads(windows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each string's zero-padded 8-byte prefix from ``sliding_uint64_windows`` output."""
    padding_bits = np.maximum(64 - 8 * np.diff(bounds), 0).view(np.uint64)
    return windows[bounds[:-1]] >> padding_bits << padding_bits


def split_bytes(stream: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Split a byte stream into strings of the given sizes."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(stream),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def spans(values: np.ndarray) -> list[tuple[int, int]]:
    """Return ``(start, end)`` for each run of equal values."""
    return list(pairwise(find_run_boundaries(values).tolist()))


def find_duplicate_indices(strings: pa.BinaryArray) -> np.ndarray:
    """Map each string to the index of an equal, canonical string, which maps to itself.

    Duplicates share a canonical index unless a hash collision has overwritten their slot.
    """
    windows = sliding_uint64_windows(strings)
    sizes = byte_lengths(strings)
    bounds = sizes_to_offsets(sizes)
    prefixes = heads(windows, bounds)
    long_indices = np.flatnonzero(sizes > 8)
    hashes = prefixes.astype(np.uint64)
    hashes[long_indices] += windows[bounds.take(long_indices + 1) - 8] * np.uint64(
        GOLDEN_RATIO_64
    )
    hashes ^= hashes >> 32
    hashes *= np.uint64(GOLDEN_RATIO_64)
    n_bits = min(len(strings).bit_length() + 1, RECENT_BITS)
    hashes >>= 64 - n_bits
    slots = hashes.view(np.int64)
    hash_table = np.empty(1 << n_bits, np.int32)
    hash_table[slots] = np.arange(len(strings), dtype=np.int32)
    canonical = hash_table.take(slots).astype(np.int64)
    collisions = np.flatnonzero(
        (prefixes.take(canonical) != prefixes) | (sizes.take(canonical) != sizes)
    )
    canonical[collisions] = collisions
    long_indices = long_indices.compress(canonical.take(long_indices) != long_indices)
    collisions = long_indices.compress(
        pc.not_equal(
            strings.take(long_indices), strings.take(canonical.take(long_indices))
        )
    )
    canonical[collisions] = collisions
    return canonical


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    n_bits = len(values).bit_length()
    if int(values.max(initial=0)) >> 64 - n_bits:
        return np.unique(values, return_inverse=True)
    # Sorting values with their indices packed into spare bits is several times faster than argsort.
    packed = values.view(np.uint64) << n_bits | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = (packed & (1 << n_bits) - 1).view(np.int64)
    codes = np.zeros(len(values), np.int64)
    packed >>= n_bits
    codes[order[1:]] = np.cumsum(packed[1:] != packed[:-1])
    return packed.take(find_run_boundaries(packed)[:-1]).view(values.dtype), codes


def _encode_byte_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a dictionary of byte 5-grams and the ID of the 5-gram ending at each byte.

    A 5-gram is repeated in the dictionary only if a collision has evicted it from the cache.
    """
    padding = bytes(7 - len(START_PADDING)) + START_PADDING
    offsets = sizes_to_offsets([len(text) for text in texts])
    entries = [np.empty(0, np.uint64)]
    n_entries = 0
    ids = np.empty(offsets[-1], np.int32)
    # The hash is bijective. Each slot stores the remaining hash bits followed by the 5-gram's ID.
    empty_slot = (1 << 24 + RECENT_BITS) - 1
    cache = np.full(1 << RECENT_BITS, empty_slot, np.uint64)
    for first, last in spans(offsets[1:] // CHUNK_BYTES):
        chunk = texts[first:last]
        ngrams = [
            np.ndarray(len(text), ">u8", padding + text, strides=1) for text in chunk
        ]
        ngrams = np.concatenate(ngrams, dtype=np.uint64)
        tags = ngrams * (np.uint64(GOLDEN_RATIO_64) << 24)
        slots = (tags >> 64 - RECENT_BITS).view(np.int64)
        tags <<= RECENT_BITS
        chunk_ids = cache.take(slots, mode="clip")
        chunk_ids ^= tags
        misses = np.flatnonzero(chunk_ids >= empty_slot)
        new_ngrams, new_ids = _dictionary_encode(ngrams.take(misses) & (1 << 40) - 1)
        chunk_ids[misses] = new_ids = (new_ids + n_entries).view(np.uint64)
        cache[slots.take(misses)] = tags.take(misses) | new_ids
        ids[offsets[first] : offsets[last]] = chunk_ids
        entries.append(new_ngrams)
        n_entries += len(new_ngrams)
    return np.concatenate(entries), ids


def _words(texts: list[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the sorted vocabulary and all token IDs, with one end-of-text ID prepended."""
    stream = np.frombuffer(b"".join([b"\n", *texts]), np.uint8)
    is_token_end = (stream == 32) | (stream == 10)
    is_token_end[-1] = True
    tokens = split_bytes(stream, np.diff(np.flatnonzero(is_token_end), prepend=-1))
    canonical = find_duplicate_indices(tokens)
    representatives = np.flatnonzero(canonical == np.arange(len(canonical)))
    words = tokens.take(representatives)
    order = _argsort_words(words)
    words = words.take(order)
    is_new = np.append(True, pc.not_equal(words[1:], words[:-1]))
    word_ids = np.empty(len(canonical), np.int32)
    word_ids[representatives.take(order)] = np.cumsum(is_new) - 1
    return words.filter(is_new), word_ids.take(canonical).astype(np.int64)


def _argsort_words(words: pa.BinaryArray) -> np.ndarray:
    """Return the indices that sort the words, comparing full strings only when prefixes tie."""
    prefixes = heads(
        sliding_uint64_windows(words), sizes_to_offsets(byte_lengths(words))
    )
    order = np.argsort(prefixes)
    run_lengths = np.diff(find_run_boundaries(prefixes.take(order)))
    tied = np.flatnonzero((run_lengths > 1).repeat(run_lengths))
    order[tied] = order[tied].take(pc.sort_indices(words.take(order[tied])).to_numpy())
    return order


def _compute_bigram_roots(words: pa.BinaryArray, prefixes: np.ndarray) -> np.ndarray:
    """Return the root that represents each word as the context of the next word."""
    sizes = byte_lengths(words)
    byte_hashes = _hash_in_place(
        ranges(1, sizes).view(np.uint64) << 8 | concat_bytes(words)
    )
    hashes = np.add.reduceat(byte_hashes, sizes_to_offsets(sizes)[:-1])
    literal_roots = _extend_roots(np.uint64(WORD_PAIR), prefixes, sizes.clip(max=4))
    return np.where(sizes <= 4, literal_roots, hashes >> 8 | WORD_PAIR << 56)


def _extend_roots(
    roots: np.ndarray, prefixes: np.ndarray, n_bytes: np.ndarray
) -> np.ndarray:
    """Append the first ``n_bytes`` of each 4-byte word prefix to its root."""
    bits = 8 * n_bytes.astype(np.uint64)
    return roots << bits | prefixes >> 32 - bits


def _hash_in_place(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash in place, since allocating would cost more than the arithmetic."""
    for _ in range(2):
        values *= np.uint64(GOLDEN_RATIO_64)
        values ^= values >> 32
    return values

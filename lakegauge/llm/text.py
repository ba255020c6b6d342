"""A chunk of texts as flat arrays of words, letters and hashes, for use inside tasks."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio: an odd multiplier that stirs every bit into the upper ones.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

NORMALISATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()


def spell(text: bytes) -> bytes:
    """A text's tokens end to end: each word, A to Z in lower case, with a space, and a line end."""
    spelled = text.translate(NORMALISATION_TABLE) + b" \n"
    is_tidy = not spelled.startswith(b" ") and b"  " not in spelled
    return spelled if is_tidy else b" ".join([*spelled.split(), b"\n"])


def normalise_texts(texts: pa.Array) -> list[bytes]:
    return list(map(spell, texts.cast(pa.large_binary()).to_pylist()))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words between ASCII white space in order, and the number of the text that each is in."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.not_equal(words, "")
    owners = pc.list_parent_indices(lists).filter(filled).to_numpy()
    return words.filter(filled).dictionary_encode(), owners


def to_letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts end to end as lower-case code points, and where each text begins.

    Whatever is neither a letter nor an accent becomes 0, and a 0 stands on both sides of each text.
    """
    joined = "\0".join(["", *texts.to_pylist(), ""])
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    folded = np.zeros(points.max() + 1, np.uint32)
    for point in np.flatnonzero(np.bincount(points)):
        if unicodedata.category(chr(point))[0] in "LM":
            folded[point] = ord(chr(point).lower()[0])
    spans = pc.utf8_length(texts).to_numpy().astype(np.int64) + 1
    return folded.take(points), np.cumsum(spans) - spans + 1


class SpanHashes:
    """Polynomial hashes of any spans of a sequence, each from two running sums."""

    def __init__(self, values: np.ndarray) -> None:
        size = len(values)
        powers = np.cumprod(np.full(size + 1, GOLDEN_RATIO_64, np.uint64))
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum((values + np.uint64(1)) * powers[:-1], out=self._sums[1:])
        self._inverses = powers[::-1] * np.uint64(pow(GOLDEN_RATIO_64, -size, 1 << 64))

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Equal spans get equal hashes, wherever they lie and in whichever sequence."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

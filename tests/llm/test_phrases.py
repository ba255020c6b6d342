"""Tests that the phrase extraction optimizations do not change the results."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakegauge.llm import phrases
from lakegauge.llm.phrases import Contexts, concat_bytes
from lakegauge.llm.text import spell
from tests.llm.corpus import generate_text

TEXTS = [
    spell(text.encode()) for text in ["", *(generate_text(n, 200) for n in range(20))]
]

BYTE_CHUNKS_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"a" * 8]), min_size=1, max_size=4
)


def collect_predictions(contexts, n_bytes):
    odds = np.arange(n_bytes, dtype=np.uint64)
    return [
        (predictions.tolist(), gates.tolist())
        for predictions, gates in contexts.predictions(odds)
    ]


def test_hash_collisions_do_not_change_counts_or_predictions(monkeypatch):
    baseline = Contexts(TEXTS, 3)
    monkeypatch.setattr(phrases, "RECENT_BITS", 2)
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 100)
    colliding = Contexts(TEXTS, 3)
    n_bytes = len(concat_bytes(baseline.keys["tail"]))
    assert colliding.keys == baseline.keys
    assert colliding.counts().tolist() == baseline.counts().tolist()
    assert collect_predictions(colliding, n_bytes) == collect_predictions(
        baseline, n_bytes
    )


def test_predictions_do_not_rebuild_phrase_keys(monkeypatch):
    baseline = Contexts(TEXTS)
    n_bytes = len(concat_bytes(baseline.keys["tail"]))
    monkeypatch.delattr(phrases.pc, "binary_replace_slice")
    assert collect_predictions(Contexts(TEXTS), n_bytes) == collect_predictions(
        baseline, n_bytes
    )


def test_keys_with_shared_prefix_are_independent_of_input_order():
    words = [
        b"understands",
        b"understanding",
        b"understand",
        b"overlooked",
        b"overlooking",
    ]
    texts = list(map(spell, words))
    assert Contexts(texts).keys == Contexts(texts[::-1]).keys


@given(st.lists(BYTE_CHUNKS_STRATEGY.map(b"".join), min_size=1), st.integers(1, 8))
def test_duplicate_indices_point_to_equal_strings_for_any_hash_table_size(
    strings, n_bits
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(phrases, "RECENT_BITS", n_bits)
        indices = phrases.find_duplicate_indices(pa.array(strings))
    assert [strings[index] for index in indices] == strings
    assert indices[indices].tolist() == indices.tolist()


def test_words_with_same_prefix_and_suffix_are_counted_separately():
    words = [b"abcdefgh%dstuvwxyz " % n for n in (1, 2, 2, 3, 3, 3)]
    contexts = Contexts([spell(b"".join(words))])
    root = int.from_bytes(bytes([phrases.WORD]) + b"abcd")
    key_counts = zip(contexts.keys.to_pylist(), contexts.counts())
    tail_counts = [(key["tail"], n) for key, n in key_counts if key["root"] == root]
    assert tail_counts == [(b"efgh%dstuvwxyz " % n, n) for n in (1, 2, 3)]


def test_shards_are_computed_per_root_instead_of_per_phrase(monkeypatch):
    words = [b"word%d" % n for n in range(100)]
    texts = [spell(b" ".join([first, second])) for first in words for second in words]
    original_positions = phrases.positions
    recorded_roots = []
    monkeypatch.setattr(
        phrases,
        "positions",
        lambda batch: recorded_roots.extend(batch) or original_positions(batch),
    )
    contexts = Contexts(texts, 7)
    roots = contexts.keys["root"].to_numpy()
    assert contexts.shards.tolist() == (original_positions(roots) * 7 >> 32).tolist()
    assert len(recorded_roots) < len(roots) / 10


def test_large_batch_of_identical_strings_maps_to_one_index():
    assert (
        len(
            set(phrases.find_duplicate_indices(pa.array([b"understanding "] * 100_000)))
        )
        == 1
    )

"""Check the log-odds that ``BitTrees`` derives from sorted phrases against naive bit-prefix counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lakegauge.llm.bit_trees import BitTrees

BYTE_CHUNKS_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"a" * 7, b"\xff" * 8]), max_size=4
)
PHRASE_STRATEGY = st.tuples(
    st.integers(0, 2), BYTE_CHUNKS_STRATEGY.map(lambda chunks: b"".join(chunks) + b" ")
)


def to_record_batch(phrases):
    roots, tails = zip(*phrases)
    return pa.record_batch({"root": np.array(roots, np.uint64), "tail": list(tails)})


def iter_bits(phrases):
    for root, tail in phrases:
        bit_string = "".join(f"{byte:08b}" for byte in tail)
        yield from (
            (root, bit_string[:i], int(bit)) for i, bit in enumerate(bit_string)
        )


@given(
    st.lists(PHRASE_STRATEGY, min_size=1),
    st.lists(PHRASE_STRATEGY, min_size=1),
    st.integers(0, 1),
)
def test_log_odds_match_naive_bit_counts(train_phrases, test_phrases, discount):
    bit_counts, (phrases, phrase_counts) = Counter(iter_bits(train_phrases)), zip(
        *sorted(Counter(train_phrases).items())
    )
    trees = BitTrees(to_record_batch(phrases), np.array(phrase_counts), discount)

    def compute_log_odds(root, prefix, bit):
        bit_count = max(bit_counts[root, prefix, bit] - discount, 0)
        opposite_count = bit_counts[root, prefix, 1 - bit]
        return round(8 * math.log((bit_count + 0.4) / (opposite_count + 0.4)))

    for query_phrases in (train_phrases, test_phrases):
        assert trees.odds(to_record_batch(query_phrases)).tolist() == [
            compute_log_odds(*bit) for bit in iter_bits(query_phrases)
        ]


@given(
    st.dictionaries(
        PHRASE_STRATEGY, st.sampled_from([1, 255, 256, 257, 10**10]), min_size=1
    )
)
def test_log_odds_of_large_counts_are_exact_until_clamped_to_int8(phrase_counts):
    bit_counts = Counter()
    phrases = sorted(phrase_counts)
    for phrase in phrases:
        bit_counts.update(dict.fromkeys(iter_bits([phrase]), phrase_counts[phrase]))

    def compute_log_odds(root, prefix, bit):
        odds = (bit_counts[root, prefix, bit] + 0.4) / (
            bit_counts[root, prefix, 1 - bit] + 0.4
        )
        return max(-127, min(round(8 * math.log(odds)), 127))

    trees = BitTrees(
        to_record_batch(phrases),
        np.array([phrase_counts[phrase] for phrase in phrases]),
    )
    assert trees.odds(to_record_batch(phrases)).tolist() == [
        compute_log_odds(*bit) for bit in iter_bits(phrases)
    ]

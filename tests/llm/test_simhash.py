"""Tests that the Gray code index links the same fingerprints as a brute-force comparison."""

import re
from random import Random

import numpy as np
import pytest
import xxhash

from lakegauge.llm import queries
from lakegauge.llm.gray_index import link_similar_codes, gray_rank
from lakegauge.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_texts,
)
from tests.by_hand import read_rows
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    generate_text,
    get_component_ids,
    with_conflicting_columns,
)
from tests.tables import create_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_hamming_pairs(codes, max_distance):
    unsigned = np.array([code % 2**64 for code in codes], np.uint64)
    return np.argwhere(
        np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    ).tolist()


def test_fingerprint_matches_reference_for_edge_cases_and_ties():
    for text in [*EDGE_CASE_TEXTS, "a b c d", "a a a a a b"]:
        assert fingerprint((text or "").encode(), 3) % 2**64 == reference_fingerprint(
            text
        )


def test_adjacent_gray_codes_differ_by_one_bit():
    sorted_codes = np.argsort(gray_rank(np.arange(1024, dtype=np.uint64)))
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize(
    "max_distance, block_rows", [(2, 50), (2, 100_000), (0, 700), (5, 700)]
)
def test_index_components_match_brute_force(spark, max_distance, block_rows):
    rng = Random(3)
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(1500):
        flipped_bits = rng.sample(range(64), rng.randint(1, 7))
        codes.append(
            rng.choice([codes[2], rng.choice(codes)])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    codes = np.unique(np.array(codes, np.uint64)).view(np.int64).tolist()
    pairs = [
        (codes[i], codes[j]) for i, j in reference_hamming_pairs(codes, max_distance)
    ]
    edges = link_similar_codes(
        create_df(spark, "code long", list(zip(codes))), max_distance, block_rows
    )
    assert get_component_ids(codes, edges.collect()) == get_component_ids(codes, pairs)


@pytest.mark.usefixtures("large_plans")
def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    near_duplicates = [
        (n, f"{generate_text('base', 3000)} {suffix}")
        for n, suffix in enumerate(["a", "B", "b", "c"])
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, near_duplicates + make_edge_case_rows()),
        "row turn first_id fingerprint",
    )
    drop_condition = (
        "doc_id in (1, 2, 3, 1001, 1002) or doc_id is null and text is null"
    )
    deduplicated = drop_near_duplicates(docs)
    assert get_query_plan(deduplicated).count("Exchange") == 2
    assert_same_rows(
        deduplicated, docs.filter(f"({drop_condition}) is not true").distinct()
    )


def test_assigns_component_id_to_every_row(spark):
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows()),
        "fingerprint component_id node",
    )
    blank_flags = [not (text or "").strip() for _, text, *_ in make_edge_case_rows()]
    expected = [
        (row[0], 1000 if is_blank else row[0])
        for row, is_blank in zip(make_edge_case_rows(), blank_flags)
    ]
    assert_same_rows(near_duplicate_texts(docs).drop("fingerprint"), expected)


def test_sample_duplicates_match_brute_force(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    ids = [doc["doc_id"] for doc in docs]
    codes = [reference_fingerprint(doc["text"]) for doc in docs]
    component_ids = get_component_ids(
        ids, [(ids[a], ids[b]) for a, b in reference_hamming_pairs(codes, 2)]
    )
    expected = [
        (doc_id, f"{code:016x}", component_ids[doc_id])
        for doc_id, code in zip(ids, codes)
    ]
    assert_same_rows(queries.text_duplicates(spark, sample_dir), expected)

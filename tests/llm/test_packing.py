"""Tests that sequence packing preserves every document's token IDs and wastes little capacity."""

import math
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakegauge.llm import queries
from lakegauge.llm.packing import assemble_sequences, pack_best_fit, pack_sequences
from lakegauge.llm.settings import resolve_tokenizer_path
from lakegauge.llm.tokens import tokenize_documents
from tests.by_hand import read_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.tables import create_df


def reference_pieces(docs, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text, *_ in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece_tokens = token_ids[start : start + max_length]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def count_gapless_sequences(packed, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == end_offsets[sequence_id] <= capacity - length
        end_offsets[sequence_id] += length
    return len(end_offsets)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    fragments = [*"aZé.,!'s# \ń̌Jİß😀 \x1c1)", "'ll", "<|endoftext|>", "<|EndOfText|>"]
    rows = make_edge_case_rows() + [
        (n, "".join(Random(n).choices(fragments, k=30))) for n in range(900)
    ]
    path = str(Path(resolve_tokenizer_path()).with_name(name))
    pieces = tokenize_documents(
        with_conflicting_columns(
            create_df(spark, DOCUMENTS_SCHEMA, rows), "ids length"
        ),
        path,
        500,
    )
    assert_same_rows(pieces, reference_pieces(rows, path, 500))


@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_matches_linear_scan_of_bins(sizes):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in bin_loads if load + size <= 20), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + size)
    bin_ids, _ = pack_best_fit(np.array(sizes, int), 20)
    assert sorted(filter(None, np.bincount(bin_ids, sizes))) == sorted(bin_loads)


@pytest.mark.usefixtures("large_plans")
def test_merges_underfilled_bins_hierarchically_across_small_groups(spark):
    lengths = [Random(n).randint(1, 6) for n in range(400)]
    pieces = create_df(spark, "n long, length long", list(enumerate(lengths)))
    pieces = with_conflicting_columns(pieces, "bin fill offset item size piece")
    packed = pack_sequences(pieces, capacity=100, group_size=5)
    assert_same_rows(packed.drop("sequence_id", "offset"), pieces.drop("offset"))
    assert count_gapless_sequences(packed, 100) <= 1.4 * math.ceil(sum(lengths) / 100)


def test_merges_compatible_bins_when_most_are_too_full(spark):
    pieces = spark.range(0, 100, 1, 2).selectExpr("if(id % 25 = 0, 45, 70) as length")
    assert (
        count_gapless_sequences(pack_sequences(pieces, capacity=100, group_size=5), 100)
        == 98
    )


def test_terminates_when_no_pieces_can_share_a_bin(spark):
    packed = pack_sequences(
        spark.range(60).selectExpr("51 as length"), capacity=100, group_size=5
    )
    assert count_gapless_sequences(packed, 100) == 60


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="from 1 to 100"):
        pack_sequences(create_df(spark, "length int", [(length,)]), capacity=100)


def test_pieces_round_trip_through_assembled_sequences(spark):
    packed = pack_sequences(
        tokenize_documents(
            create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows()),
            resolve_tokenizer_path(),
        )
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert (
            piece.offset in sequence.starts and len(sequence.ids) == 4 * sequence.length
        )


def test_sample_sequence_count_is_near_lower_bound(spark, sample_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    pieces = reference_pieces(docs, resolve_tokenizer_path(), 2048)
    packed = queries.packed_documents(spark, sample_dir)
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    assert (
        count_gapless_sequences(packed, 2048)
        <= 1.005 * sum(piece[3] for piece in pieces) / 2048 + 1
    )

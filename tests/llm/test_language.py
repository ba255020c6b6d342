"""Tests for language identification on unseen texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakegauge.llm import queries
from lakegauge.llm.language import (
    build_codewords,
    decode,
    fit_languages,
    identify_languages,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import create_df


def create_labelled_df(spark, seeds, languages=SYLLABLES):
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, generate_text(n, 25, lang), lang) for lang in languages for n in seeds],
    )


@pytest.fixture(scope="module")
def model(session):
    mostly_english = create_labelled_df(session, range(20)).union(
        create_labelled_df(session, range(20, 400), ["en"])
    )
    return fit_languages(
        mostly_english.union(
            create_df(session, DOCUMENTS_SCHEMA, make_edge_case_rows())
        )
    )


def test_classifies_unseen_texts_in_seven_languages(spark, model):
    predictions = identify_languages(
        create_labelled_df(spark, range(1000, 1030)), model
    )
    assert predictions.filter("lang_pred != lang or ambiguous").isEmpty()


@pytest.mark.parametrize("n_languages", [4, 6, 7, 60])
def test_decode_corrects_single_bit_errors(n_languages):
    codewords = build_codewords(n_languages)
    for flips in 1 - 2 * np.eye(codewords.shape[1]):
        probabilities = decode(codewords * flips, codewords, np.ones(codewords.shape))
        assert probabilities.argmax(1).tolist() == list(range(n_languages))


def test_decode_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -2.0]])
    assert decode(margins, codewords, np.ones((2, 2))).argmax() == 1
    assert decode(margins, codewords, np.array([[1.9, 0.1], [1.9, 0.1]])).argmax() == 0


def test_flags_bilingual_text_as_ambiguous_near_even_split(spark):
    bilingual_model = fit_languages(create_labelled_df(spark, range(30), ["de", "fr"]))
    mixed_texts = [
        f"{generate_text(0, n, 'de')} {generate_text(0, 100 - n, 'fr')}"
        for n in range(0, 101, 5)
    ]
    flags = [
        row.ambiguous
        for row in identify_languages(
            documents(spark, mixed_texts), bilingual_model
        ).collect()
    ]
    assert any(flags[7:14]) and not any(flags[:4] + flags[-4:])


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows()), "score means"
    )
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES) == has_letter == (row.lang_pred != "und")
        assert 0 <= row.score <= 1 and row["a.b"] == row.means == "kept"


def test_predictions_are_independent_of_row_order(spark, model):
    texts = [
        generate_text(n, 3 + n % 40 * 30, lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    forward_docs, reversed_docs = (
        documents(spark, ordering).coalesce(1) for ordering in (texts, texts[::-1])
    )
    results = (
        identify_languages(docs, model) for docs in (forward_docs, reversed_docs)
    )
    assert_same_rows(
        *(df.select("text", "lang_pred", F.round("score", 4)) for df in results)
    )


@pytest.mark.parametrize(
    "languages, expected", [([], ("und", 0.0, True)), (["de"], ("de", 1.0, False))]
)
def test_model_trained_on_zero_or_one_language(spark, languages, expected):
    model = fit_languages(create_labelled_df(spark, range(3), languages))
    predictions = identify_languages(documents(spark, ["word"]), model)
    assert_same_rows(predictions.select("lang_pred", "score", "ambiguous"), [expected])


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labelled_docs = queries.read_table(spark, sample_dir).dropna(
        subset=["text", "lang"]
    )
    held_out = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labelled_docs, "doc_id")
    )
    assert held_out.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.98

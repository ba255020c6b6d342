"""Tests that fitted sampling rates meet their targets and match a NumPy gradient descent."""

import re
from collections import Counter

import numpy as np
import pytest

from lakegauge.llm.domains import compute_domain_posteriors, fit_domains
from lakegauge.llm.mixing import MixtureConfig, TargetShares, mixing_rates, resample
from lakegauge.sources.scratch import scratch_scope
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import create_df

EXAMPLES_SCHEMA = "text string, domain string"
LANGUAGES = ["de", "en", "fr"]
SOURCES = ["books", "crawl", "news"]


@pytest.fixture(scope="module")
def model(session):
    examples = [
        (generate_text(n, 80, lang), lang) for lang in LANGUAGES for n in range(30)
    ]
    with scratch_scope(session):
        yield fit_domains(
            create_df(session, EXAMPLES_SCHEMA, [*examples, ("unlabelled", None)])
        )


@pytest.fixture
def corpus(spark):
    """Return a corpus skewed to English and crawl data, with some half-German, half-French texts."""
    language_pairs = [("en", "en")] * 4 + [("de", "de"), ("fr", "fr"), ("de", "fr")]
    sources = ["crawl"] * 3 + ["books", "news"]
    texts = [
        " ".join(generate_text(n, 2 + n % 9, lang) for lang in language_pairs[n % 7])
        for n in range(1400)
    ]
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, None, sources[n % 5]) for n, text in enumerate(texts)],
    )


def rates_to_arrays(rates):
    """Return arrays of per-row source and domain shares, token counts, rates and copy counts."""
    rows = rates.collect()
    shares = [
        [r.source == s for s in SOURCES] + [r.posteriors[d] for d in LANGUAGES]
        for r in rows
    ]
    return np.array(shares), *np.array([(r.n_tokens, r.rate, r.copies) for r in rows]).T


def test_posteriors_are_one_hot_for_single_domain_text_and_priors_for_null(
    spark, model
):
    docs = documents(
        spark, [*(generate_text("new", 40, lang) for lang in LANGUAGES), None]
    )
    result = compute_domain_posteriors(docs, model, ["doc_id"])
    posteriors = np.array([row.posteriors for row in sorted(result.collect())])
    assert posteriors == pytest.approx(np.vstack([np.eye(3), [1 / 3] * 3]), abs=0.01)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result))


def test_expected_and_sampled_token_counts_meet_targets(model, corpus):
    config = MixtureConfig(
        TargetShares(exponent=0), TargetShares({"en": 0.4, "absent": 0.5}, exponent=0)
    )
    rates = mixing_rates(corpus, model, config)
    shares, tokens, rate, copies = rates_to_arrays(rates)
    targets = tokens.sum() * np.array([1 / 3, 1 / 3, 1 / 3, 0.3, 0.4, 0.3])
    assert ((shares > 0.1) & (shares < 0.9)).any(1).mean() > 0.1
    assert (rate * tokens) @ shares == pytest.approx(targets, rel=0.01)
    assert (copies * tokens) @ shares == pytest.approx(targets, rel=0.08)
    sampled_counts = Counter(
        doc_id for (doc_id,) in resample(corpus, rates).select("doc_id").collect()
    )
    assert sampled_counts == Counter(dict(rates.select("doc_id", "copies").collect()))


def test_infeasible_targets_yield_bounded_least_squares_fit(model, corpus):
    target_shares = TargetShares({"books": 0, "crawl": 0.5}), TargetShares(
        {"de": 0.9, "en": 0}
    )
    config = MixtureConfig(*target_shares, max_rate=2, tolerance=0, max_steps=14)
    shares, tokens, rate, _ = rates_to_arrays(mixing_rates(corpus, model, config))
    available_tokens = tokens @ shares
    targets = tokens.sum() * np.array([0, 0.5, 0.5, 0.9, 0, 0.1])
    expected = 1
    for _ in range(14):
        gradient = shares @ (
            ((expected * tokens) @ shares - targets) / available_tokens
        )
        expected = np.clip(expected - 2 / 3 * gradient, 0, 2)
    assert rate == pytest.approx(expected) and (rate.min(), rate.max()) == (0, 2)


def test_meets_per_source_targets_for_thousands_of_sources(spark):
    sources = [None, *(f"feed {n}" for n in range(2000))]
    sizes = [n % 5 for n in range(1, len(sources) + 1)]
    rows = [
        (n, "word " * size, None, source)
        for n, (source, size) in enumerate(zip(sources, sizes))
    ]
    target_shares = TargetShares(
        {"feed 0": 0.0005, "feed 3": 0.2, "absent": 0.5}, exponent=0.5
    )
    empty_model = fit_domains(create_df(spark, EXAMPLES_SCHEMA, []))
    rates = mixing_rates(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        empty_model,
        MixtureConfig(target_shares),
    ).collect()
    targets = dict(zip(sources, target_shares.divide(sum(sizes), sources, sizes)))
    assert {r.source: r.rate * r.n_tokens for r in rates} == pytest.approx(
        targets, rel=0.01
    )


@pytest.mark.usefixtures("large_plans")
def test_handles_edge_case_rows_without_labelled_examples(spark):
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows()),
        "row row_key id copies rate word",
    )
    rates = mixing_rates(
        docs,
        fit_domains(create_df(spark, EXAMPLES_SCHEMA, [])),
        MixtureConfig(epochs=2),
    )
    assert {tuple(row.posteriors.items()) for row in rates.collect()} == {
        (("unknown", 1.0),)
    }
    non_blank_docs = docs.where(r"text rlike '\\S'")
    assert_same_rows(resample(docs, rates), non_blank_docs.union(non_blank_docs))

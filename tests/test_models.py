"""Test trained models against baselines on held-out data, and save/load round trips."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from lakegauge.models import frequency, matching
from lakegauge.models.scaler import FeatureScaler
from lakegauge.models.tiers import assign_asset_tiers
from lakegauge.models.value_model import ValueModel
from lakegauge.operators.identity import get_latest_snapshot
from lakegauge.plans import learning
from lakegauge.queries import identity, quality, value
from lakegauge.queries.warehouse import LOAD_DAY, VALUATION_DAY
from lakegauge.schemas import (
    SCORE_COLUMNS,
    TABLE_COUNTS_SCHEMA,
    TABLE_META_SCHEMA,
    TABLE_SCORES_SCHEMA,
)
from lakegauge.sources.lake import read_input
from tests.by_hand import is_finite, is_valid_identifier, read_latest_master, read_rows
from tests.compare import assert_same_rows
from tests.tables import create_df, march


def compute_centroid_distances(points, labels):
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    return np.linalg.norm(points - [centroids[label] for label in labels], axis=1)


def test_tier_inertia_does_not_exceed_quadrant_baseline(spark, data_dir):
    scores = {
        (row["project_name"], row["table_name"]): [row[name] for name in SCORE_COLUMNS]
        for row in read_rows(data_dir, "table_scores")
        if row["statis_date"] == VALUATION_DAY
    }
    tier_rows = value.asset_tiers(spark, data_dir).collect()
    assert sorted(row[:2] for row in tier_rows) == sorted(scores)
    points = np.clip(
        [[s if is_finite(s) else 0 for s in scores[row[:2]]] for row in tier_rows], 0, 2
    )
    tiers = np.array([row.tier for row in tier_rows])
    sizes = [np.sum(tiers == tier) for tier in (1, 2, 3, 4)]
    assert (
        sizes == sorted(sizes, reverse=True)
        and min(sizes) > 0
        and sum(sizes) == len(tier_rows)
    )
    distances = compute_centroid_distances(points, tiers)
    assert [row.distance for row in tier_rows] == approx(distances, abs=1e-9)
    above_mean = points > points.mean(axis=0)
    quadrant_distances = compute_centroid_distances(
        points, 2 * above_mean[:, 1] + above_mean[:, 3]
    )
    assert np.sum(distances**2) <= np.sum(quadrant_distances**2) + 1e-9


@pytest.mark.parametrize("different", [0, 1, 3, 4, 6])
def test_tier_count_is_distinct_point_count_capped_at_four(spark, different):
    rows = [
        ("p", f"t{n}", n // 3 / 10, 1.0, 1.0, None, march(1))
        for n in range(3 * different)
    ]
    tiers = assign_asset_tiers(create_df(spark, TABLE_SCORES_SCHEMA, rows)).collect()
    assert {row.tier for row in tiers} == set(range(1, min(different, 4) + 1))


def compute_accuracies(predictions):
    class_counts = Counter(
        row.declared_freq for row in predictions if row.split_name == "train"
    )
    majority_class = max(sorted(class_counts), key=class_counts.get)
    test_rows = [row for row in predictions if row.split_name == "test"]
    return (
        np.mean([row.declared_freq == row.predicted_freq for row in test_rows]),
        np.mean([row.declared_freq == majority_class for row in test_rows]),
    )


@pytest.mark.parametrize(("size", "margin"), [("sf0.01", 0.05), ("sf0.1", 0.2)])
def test_frequency_model_beats_majority_class_baseline(spark, sample_dir, size, margin):
    predictions_df = quality.update_frequency_model(
        spark, str(Path(sample_dir).with_name(size))
    )
    accuracy, baseline = compute_accuracies(predictions_df.collect())
    assert accuracy >= baseline + margin
    assert frequency.build_accuracy_report(predictions_df).first()[1:] == approx(
        (accuracy, baseline)
    )


def test_predicts_frequency_for_every_edge_case_table(spark, odd_dir):
    tables = {
        (row["project_name"], row["table_name"])
        for row in read_rows(odd_dir, "table_meta")
    }
    predictions = quality.update_frequency_model(spark, odd_dir).collect()
    assert sorted(row[:2] for row in predictions) == sorted(tables)
    assert {row.predicted_freq for row in predictions} <= {10, 20, 30, 50}


def test_predicted_frequency_is_null_without_training_data(spark):
    meta_row = {
        "project_name": "p",
        "table_name": "odd",
        "freq": 10,
        "statis_date": march(1),
    }
    meta_df = create_df(spark, TABLE_META_SCHEMA, [meta_row])
    counts_df = create_df(spark, TABLE_COUNTS_SCHEMA, [])
    assert_same_rows(
        frequency.predict_frequencies(meta_df, counts_df),
        [("p", "odd", 10, "test", None)],
    )


def net_matches(records, predicted_keys):
    evaluated = [
        r
        for r in records.values()
        if is_valid_identifier(r["jmsfzh"]) and predicted_keys[r["record_id"]]
    ]
    return sum(
        1 if predicted_keys[r["record_id"]] == r["jmsfzh"] else -1 for r in evaluated
    )


def match_by_unique_identifier(records, master):
    """Return baseline matches by uniquely owned health card, or else uniquely owned phone number."""
    keys_by_identifier = defaultdict(set)
    for row in master:
        for name in ("jkkh", "sjhm"):
            if is_valid_identifier(row["jmsfzh"]) and is_valid_identifier(row[name]):
                keys_by_identifier[name, row[name]].add(row["jmsfzh"])
    unique_matches = {
        identifier: min(keys)
        for identifier, keys in keys_by_identifier.items()
        if len(keys) == 1
    }
    return {
        record_id: unique_matches.get(("jkkh", row["jkkh"]))
        or unique_matches.get(("sjhm", row["sjhm"]))
        for record_id, row in records.items()
    }


def test_matching_model_is_no_worse_than_rule_based_baseline(spark, data_dir):
    staged = read_rows(data_dir, "person_staging")
    master = read_latest_master(data_dir)
    records = {
        row["record_id"]: row for row in staged if row["statis_date"] >= LOAD_DAY
    }
    matches = identity.identity_match_model(spark, data_dir).collect()
    predicted_keys = {row.record_id: row.predicted_key for row in matches}
    assert sorted(row.record_id for row in matches) == sorted(records)
    assert set(predicted_keys.values()) <= {None, *(row["jmsfzh"] for row in master)}
    for row in matches:
        assert 0 <= row.confidence <= 1 if row.predicted_key else row.confidence is None
    assert net_matches(records, predicted_keys) >= net_matches(
        records, match_by_unique_identifier(records, master)
    )


def test_matching_model_has_no_label_leakage(spark, store, sample_dir):
    staging_df = read_input(spark, sample_dir, "person_staging")
    master_df = get_latest_snapshot(read_input(spark, sample_dir, "person_master"))
    masked_df = staging_df.withColumn(
        "jmsfzh", F.when(F.col("statis_date") < LOAD_DAY, F.col("jmsfzh"))
    )
    matches_df, masked_matches_df = (
        learning.match_records(store, df, master_df, LOAD_DAY)
        for df in (staging_df, masked_df)
    )
    assert_same_rows(
        *(
            df.select("record_id", "predicted_key")
            for df in (matches_df, masked_matches_df)
        )
    )
    report = matching.match_report(matches_df).first()
    assert report.keyed_cnt >= report.net_matches > report.baseline_net_matches > 0


def test_saved_scaler_round_trips_and_transforms_new_data(spark, store):
    schema = "x double, unseen double"
    train_df = create_df(
        spark, schema, [(2.0, None), (4.0, math.nan), (math.inf, None)]
    )
    fitted = FeatureScaler.fit(train_df, ["x", "unseen"], {"x": [5]})
    fitted.save(store, "scaler")
    loaded = FeatureScaler.load(store, "scaler")
    assert loaded == fitted
    scaled_df = loaded.transform(create_df(spark, schema, [(1.0, 1.0), (6.0, 1.0)]))
    assert_same_rows(
        scaled_df.drop("x", "unseen"), [(-0.5, None, 3.0), (2.0, None, None)]
    )


def test_saved_value_model_preserves_weights_and_base_period(spark, store):
    base_rows = [
        ("p", "a", 0.0, 1.0, 1.0, 1.0, march(1)),
        ("p", "b", 0.5, 1.0, 1.0, 1.0, march(2)),
    ]
    later_rows = [("p", "c", 0.25, 0.0, 0.5, 1.0, march(9))]
    ValueModel.fit(
        create_df(spark, TABLE_SCORES_SCHEMA, base_rows + later_rows), march(7)
    ).save(store, "weights")
    loaded = ValueModel.load(store, "weights")
    assert loaded == ValueModel([1.0, 0.0, 0.0], march(1), march(7))
    valuation_df = loaded.transform(create_df(spark, TABLE_SCORES_SCHEMA, later_rows))
    assert_same_rows(valuation_df, [("p", "c", 0.05, 0.25, 0.25, march(9))])


@pytest.mark.parametrize("model", [FeatureScaler, ValueModel])
def test_loading_missing_model_raises(store, model):
    with pytest.raises(FileNotFoundError):
        model.load(store, "absent")

"""Feature engineering queries for the health checkups, the company register and the embeddings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.functions.cells import finite_or_null
from lakegauge.functions.features import bin_number
from lakegauge.models.scaler import FeatureScaler
from lakegauge.operators import features, information, list_weights
from lakegauge.operators.value import INDEX_MULTIPLIERS, VALUATION_SCORE_COLUMNS
from lakegauge.queries.warehouse import LOAD_DAY, SHARED_PROJECT, open_lake
from lakegauge.schemas import DATE, TABLE_DAY
from lakegauge.sources.lake import read_input
from lakegauge.sources.scratch import materialize
from lakegauge.sources.store import Store

# Clinical cut points of the checkup measurements.
BIN_EDGES = {
    "age": (18, 45, 65),
    "height_cm": (150, 170),
    "weight_kg": (50, 80),
    "systolic": (90, 120, 140),
    "glucose": (3.9, 6.1, 7.8, 11.1),
}
MEASUREMENTS = tuple(BIN_EDGES)
RISK_FACTORS = ("age", "systolic", "glucose")
INDEX_FEATURES = ("age", "weight_kg", "systolic", "glucose")
LABEL = "risk_class"
EMBEDDING_BIN_EDGES = (-0.125, 0, 0.125)
SCALER_APPLIES_FROM = date(2024, 2, 23)


def bin_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize each checkup's risk factors into bin numbers."""
    checkups = _read_checkups(spark, data_dir).select("check_id", *RISK_FACTORS)
    return features.bin_features(
        checkups, {name: BIN_EDGES[name] for name in RISK_FACTORS}
    )


def bin_smooth_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each checkup's glucose value to the mean of its bin."""
    checkups = _read_checkups(spark, data_dir).select(
        "check_id", "clinic_id", "glucose"
    )
    return features.smooth_feature(
        checkups, "glucose", BIN_EDGES["glucose"], "glucose_smooth"
    )


def bin_smooth_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checkup's glucose bin with that bin's minimum, median and maximum."""
    glucose_bin = bin_number(
        finite_or_null(F.col("glucose")), BIN_EDGES["glucose"]
    ).alias("glucose_bin")
    checkups = _read_checkups(spark, data_dir).select(
        "check_id", "glucose", glucose_bin
    )
    aggregations = {"bin_min": "min", "bin_median": "median", "bin_max": "max"}
    return features.smooth_feature(
        checkups, "glucose", BIN_EDGES["glucose"], aggregations
    )


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each checkup's numeric columns to [0, 1] and return them as one array."""
    scaled = features.min_max_scale(
        _read_checkups(spark, data_dir), [*MEASUREMENTS, "form_version"]
    )
    return scaled.select("check_id", "norm_features")


def class_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of the risk class distribution at each clinic."""
    checkups = _read_checkups(spark, data_dir).filter(F.isnotnull("clinic_id"))
    districts = read_input(spark, data_dir, "clinics").select("clinic_id", "district")
    return (
        information.compute_class_entropy(checkups, ["clinic_id"], LABEL)
        .join(districts, "clinic_id", "left")
        .select("clinic_id", "district", "row_cnt", "class_cnt", "entropy_bits")
    )


def weighted_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted sum of each table's daily scores using fixed business weights."""
    scores = read_input(spark, data_dir, "table_scores").select(
        *TABLE_DAY, *VALUATION_SCORE_COLUMNS
    )
    term_columns = [name.replace("score", "term") for name in VALUATION_SCORE_COLUMNS]
    weighted = features.add_weighted_sum(
        scores.distinct(),
        VALUATION_SCORE_COLUMNS,
        INDEX_MULTIPLIERS["bvi_score"],
        term_names=term_columns,
    )
    return weighted.drop(*VALUATION_SCORE_COLUMNS)


def date_round_trip(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Parse each company's founding date, format it back to a string and derive the company's age."""
    companies = read_input(spark, data_dir, "corps_m").select("corp_id", "founded")
    return features.read_dates(companies, "founded", day)


def feature_entropy_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an entropy-weighted index per complete checkup, after glucose smoothing and scaling."""
    feature_columns = [
        finite_or_null(F.col(name)).alias(name) for name in INDEX_FEATURES
    ]
    checkups = _read_checkups(spark, data_dir).select("check_id", *feature_columns)
    complete_checkups = materialize(checkups.dropna().distinct())
    smoothed = features.smooth_feature(
        complete_checkups, "glucose", BIN_EDGES["glucose"], "glucose"
    )
    indexed = features.add_entropy_index(smoothed, INDEX_FEATURES, "feature_index")
    return indexed.select("check_id", "feature_index")


def information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binned measurement's information gain with respect to the risk class."""
    return information.compute_information_gain(
        _read_checkups(spark, data_dir), BIN_EDGES, LABEL
    )


def quantile_bins_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate decile bins and their means for each measurement."""
    return features.compute_quantile_bins(_read_checkups(spark, data_dir), MEASUREMENTS)


def entropy_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cut points of each risk factor that best separate the risk classes."""
    return information.entropy_cut_points(
        _read_checkups(spark, data_dir), RISK_FACTORS, LABEL
    )


def scaler_fit_apply(
    spark: SparkSession, data_dir: str, split_date: date = SCALER_APPLIES_FROM
) -> DataFrame:
    """Fit and save a scaler on checkups before ``split_date``, then reload and apply it to later ones."""
    store = Store.scratch(spark)
    checkups = _read_checkups(spark, data_dir)
    train_df = checkups.filter(F.col(DATE) < split_date)
    holdout_df = checkups.filter(F.col(DATE) >= split_date)
    scaler = FeatureScaler.fit(
        train_df, ["age", "weight_kg", "systolic"], {"glucose": BIN_EDGES["glucose"]}
    )
    scaler.save(store, "checkup_scaler")
    return (
        FeatureScaler.load(store, "checkup_scaler")
        .transform(holdout_df)
        .withColumnRenamed("weight_kg_scaled", "weight_scaled")
        .select(
            "check_id",
            "age_scaled",
            "weight_scaled",
            "systolic_scaled",
            "glucose_smooth",
        )
    )


def list_position_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bin counts, entropy and weight of each embedding dimension."""
    return list_weights.compute_position_weights(
        _read_embeddings(spark, data_dir), "embedding", EMBEDDING_BIN_EDGES
    )


def list_entropy_weighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply per-dimension entropy weights to each embedding, and return the terms and their sum."""
    vectors = _read_embeddings(spark, data_dir)
    position_weights = list_weights.compute_position_weights(
        vectors, "embedding", EMBEDDING_BIN_EDGES
    )
    weighted = list_weights.apply_position_weights(
        vectors, "embedding", position_weights
    )
    return weighted.select("vec_id", "terms", "weighted_total")


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_lake(spark, data_dir).table(SHARED_PROJECT, "embeddings")


def _read_checkups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "checkups_d")

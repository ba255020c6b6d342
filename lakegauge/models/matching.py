"""Link records to known people without a national ID, training on records that have one.

A blocking key is a document number, a phone number, a name, or a name combined with a phone or
health card number. A key yields a candidate only if it identifies exactly one person in the master
table. This bounds the candidates per record, however common its name or phone number. A logistic
regression then scores each candidate pair on field agreement and disagreement.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import product
from operator import and_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.cells import sum_columns
from lakegauge.functions.identifiers import nullify_placeholder
from lakegauge.operators.joins import lookup_join
from lakegauge.operators.linkage import single_value_or_null
from lakegauge.schemas import DATE, PERSON_ATTRIBUTES, PERSON_KEY
from lakegauge.sources.scratch import materialize

NAME_COLUMNS = ("xm", "cyxm")

# Source columns for each match field.
MATCH_FIELDS = {
    "name": NAME_COLUMNS,
    "phone": ("sjhm", "cysjhm"),
    "current_phone": ("sjhm",),
    "passport": ("hzhm",),
    "card": ("jkkh",),
    "health_record": ("jkdabh",),
}
BLOCKING_KEYS = {
    **{field: (field,) for field in MATCH_FIELDS},
    "name_and_phone": ("name", "phone"),
    "name_and_card": ("name", "card"),
}
FEATURES = (
    *(f"found_by_{key}" for key in BLOCKING_KEYS),
    *(f"{outcome}_{field}" for field in MATCH_FIELDS for outcome in ("same", "other")),
)


def build_candidate_pairs(staging: DataFrame, master: DataFrame) -> DataFrame:
    """Pair each record with every ``candidate`` found by blocking, and compute the ``FEATURES``."""
    records = materialize(
        staging.select("record_id", DATE, *_hash_match_attributes()).distinct()
    )
    master_records = master.select(*_hash_match_attributes()).dropna(
        subset=[PERSON_KEY]
    )
    master_records = master_records.withColumn("person", F.xxhash64(PERSON_KEY))
    blocking_index = (
        _explode_blocking_keys(master_records, "person")
        .groupBy("clue", "value")
        .agg(single_value_or_null("person").alias("person"))
    )
    found_by_flags = [
        F.bool_or(F.col("clue") == i).alias(f"found_by_{key}")
        for i, key in enumerate(BLOCKING_KEYS)
    ]
    record_keys = materialize(_explode_blocking_keys(records, "record_id"))
    candidates = materialize(
        lookup_join(record_keys, blocking_index.dropna(), ["clue", "value"], "inner")
        .groupBy("record_id", "person")
        .agg(*found_by_flags)
        .join(records, "record_id")
    )
    people = master_records.groupBy("person", F.col(PERSON_KEY).alias("candidate")).agg(
        F.struct(*(F.max(name).alias(name) for name in PERSON_ATTRIBUTES)).alias(
            "known"
        )
    )
    pairs = lookup_join(candidates, people, ["person"], "inner").withColumns(
        _build_comparison_features()
    )
    features = [F.col(name).cast("int") for name in FEATURES]
    return pairs.select("record_id", DATE, PERSON_KEY, "candidate", *features)


def fit_confidence(pairs: DataFrame) -> Column:
    """Fit on pairs whose record has a person key and return a match probability expression."""
    label = (F.col(PERSON_KEY) == F.col("candidate")).cast("double").alias("label")
    # The features are binary, so any number of pairs aggregates to a few weighted patterns.
    patterns = (
        pairs.dropna().groupBy(*FEATURES, label).agg(F.count("*").alias("weight"))
    )
    # A synthetic all-zero match and non-match keep the fit well defined on single-class data.
    prior = pairs.sparkSession.range(2).select(
        *(F.lit(0) for _ in FEATURES), "id", F.lit(1)
    )
    train_df = materialize(patterns.union(prior).hint("rebalance"))
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=30, tol=1e-4
    )
    model = regression.fit(
        train_df.withColumn("features", array_to_vector(F.array(*FEATURES)))
    )
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    ]
    return 1 / (1 + F.exp(-(sum_columns(terms) + model.intercept)))


def match_records(staging: DataFrame, master: DataFrame, start_date: date) -> DataFrame:
    """Predict the person for each record loaded from ``start_date`` on, training on earlier ones.

    Returns ``predicted_key`` and ``confidence`` where the match probability exceeds 0.5. For
    evaluation, also returns the record's own non-placeholder ``stated_key`` and a rule-based
    ``baseline_key``: the unique match on health card, falling back to current phone number.
    """
    is_needed = nullify_placeholder(F.col(PERSON_KEY)).isNotNull() | (
        F.col(DATE) >= start_date
    )
    pairs = materialize(build_candidate_pairs(staging.filter(is_needed), master))
    confidence = fit_confidence(pairs.filter(F.col(DATE) < start_date))
    likely_match = F.when(
        F.col("confidence") > 0.5, F.struct("confidence", "candidate")
    )

    def get_candidate(blocking_key: str) -> Column:
        return F.max(F.when(F.col(f"found_by_{blocking_key}") == 1, F.col("candidate")))

    all_records = staging.select(
        "record_id", DATE, nullify_placeholder(F.col(PERSON_KEY)).alias(PERSON_KEY)
    )
    return (
        pairs.withColumn("confidence", confidence)
        .unionByName(all_records, allowMissingColumns=True)
        .filter(F.col(DATE) >= start_date)
        .groupBy("record_id")
        .agg(
            F.max(likely_match)["candidate"].alias("predicted_key"),
            F.max(likely_match)["confidence"].alias("confidence"),
            F.max(PERSON_KEY).alias("stated_key"),
            F.coalesce(get_candidate("card"), get_candidate("current_phone")).alias(
                "baseline_key"
            ),
        )
    )


def match_report(matches: DataFrame) -> DataFrame:
    """Return one row of correct minus incorrect matches on keyed records, for model and baseline."""

    def count_net_matches(prediction_col: str) -> Column:
        is_correct = (F.col(prediction_col) == F.col("stated_key")).cast("int")
        return F.zeroifnull(F.sum(2 * is_correct - 1))

    return matches.agg(
        F.count("stated_key").alias("keyed_cnt"),
        count_net_matches("predicted_key").alias("net_matches"),
        count_net_matches("baseline_key").alias("baseline_net_matches"),
    )


def _hash_match_attributes() -> list[Column]:
    """Return the person key and hashed attributes, with placeholders replaced by null.

    Hashes are sufficient because attributes are only compared for equality.
    """

    def hash_attribute(name: str) -> Column:
        trimmed = F.trim(name)
        is_valid = (
            ~trimmed.isin("", "N/A")
            if name in NAME_COLUMNS
            else nullify_placeholder(trimmed).isNotNull()
        )
        return F.when(is_valid, F.xxhash64(name)).alias(name)

    return [
        nullify_placeholder(F.col(PERSON_KEY)).alias(PERSON_KEY),
        *map(hash_attribute, PERSON_ATTRIBUTES),
    ]


def _explode_blocking_keys(df: DataFrame, id_col: str) -> DataFrame:
    """Return a row per non-null key: ``id_col``, the key's ``BLOCKING_KEYS`` index and its hash."""

    def hash_key(columns: Sequence[str]) -> Column:
        return F.when(reduce(and_, map(F.isnotnull, columns)), F.xxhash64(*columns))

    key_structs = [
        F.struct(F.lit(position).alias("clue"), hash_key(columns).alias("value"))
        for position, fields in enumerate(BLOCKING_KEYS.values())
        for columns in product(*(MATCH_FIELDS[field] for field in fields))
    ]
    return df.select(id_col, F.inline(F.array(*key_structs))).dropna()


def _build_comparison_features() -> dict[str, Column]:
    """Build per-field agreement and disagreement flags for a record and its candidate.

    A field agrees if the two share a value, and disagrees if both have values but share none.
    """
    features = {}
    for field, columns in MATCH_FIELDS.items():
        record_cols = [F.col(name) for name in columns]
        master_cols = [F.col(f"known.{name}") for name in columns]
        any_equal = F.array_max(
            F.array(
                *(left == right for left, right in product(record_cols, master_cols))
            )
        )
        features[f"same_{field}"] = any_equal.eqNullSafe(True)
        features[f"other_{field}"] = any_equal.eqNullSafe(False)
    return features

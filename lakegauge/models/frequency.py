"""Infer update frequencies from table history, for tables whose names do not declare one."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegauge.functions.scores import FREQUENCY_BY_SUFFIX, update_age_days
from lakegauge.operators.days import distinct_table_series
from lakegauge.schemas import DATE, TABLE_KEY
from lakegauge.sources.scratch import materialize

FREQUENCY_CODES = sorted(FREQUENCY_BY_SUFFIX.values())
FEATURES = (
    "update_rate",
    "resize_rate",
    "recount_rate",
    "least_age",
    "median_age",
    "greatest_age",
)

# Sentinel for missing values. All features are non-negative, so a tree split can isolate it.
UNKNOWN = -1.0

# In epoch seconds this is the year 5138; larger timestamps are treated as milliseconds.
MAX_EPOCH_SECONDS = 10**11


def build_update_features(meta: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each table's latest declared frequency and the ``FEATURES`` built from its history."""
    table_window = Window.partitionBy(*TABLE_KEY).orderBy(DATE)
    updated_at = F.col("last_update_time")
    epoch_seconds = F.when(
        updated_at > MAX_EPOCH_SECONDS, F.floor(updated_at / 1000)
    ).otherwise(updated_at)

    def has_changed(name: str) -> Column:
        return (F.col(name) != F.lag(name).over(table_window)).cast("int")

    meta_features = (
        distinct_table_series(
            meta.withColumn("updated", epoch_seconds),
            "freq",
            "total_fize_size",
            "updated",
        )
        .withColumns(
            {
                "age": update_age_days(F.col("updated"), F.col(DATE)),
                "was_updated": has_changed("updated"),
                "was_resized": has_changed("total_fize_size"),
            }
        )
        .groupBy(*TABLE_KEY)
        .agg(
            F.max_by("freq", DATE).alias("declared_freq"),
            F.avg("was_updated").alias("update_rate"),
            F.avg("was_resized").alias("resize_rate"),
            F.min("age").alias("least_age"),
            F.median("age").alias("median_age"),
            F.max("age").alias("greatest_age"),
        )
    )
    count_features = (
        distinct_table_series(counts, "row_cnt")
        .withColumn("was_recounted", has_changed("row_cnt"))
        .groupBy(*TABLE_KEY)
        .agg(F.avg("was_recounted").alias("recount_rate"))
    )
    return meta_features.join(count_features, list(TABLE_KEY), "left").fillna(
        UNKNOWN, list(FEATURES)
    )


def predict_frequencies(meta: DataFrame, counts: DataFrame) -> DataFrame:
    """Return a ``predicted_freq`` for every table, using a decision tree on its update features.

    Tables that declare a frequency are split into ``train`` and ``test`` by the parity of their
    name length. The tree is fitted on the training split; if that is empty, predictions are null.
    """
    split = (
        F.when(~F.col("declared_freq").isin(FREQUENCY_CODES), "undeclared")
        .when(F.length("table_name") % 2 == 0, "train")
        .otherwise("test")
    )
    features_df = materialize(
        build_update_features(meta, counts).withColumn("split_name", split)
    )
    features_df = features_df.withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    label = (
        F.array_position(F.lit(FREQUENCY_CODES), F.col("declared_freq")) - 1
    ).alias(
        "label",
        metadata={"ml_attr": {"type": "nominal", "num_vals": len(FREQUENCY_CODES)}},
    )
    train_df = features_df.filter(F.col("split_name") == "train").select(
        "features", label
    )
    if train_df.isEmpty():
        predictions = features_df.withColumn("prediction", F.lit(None))
    else:
        tree = DecisionTreeClassifier(maxDepth=4, minWeightFractionPerNode=0.01, seed=0)
        predictions = tree.fit(train_df).transform(features_df)
    freq_code = F.get(F.lit(FREQUENCY_CODES), F.col("prediction").cast("int"))
    return predictions.select(
        *TABLE_KEY, "declared_freq", "split_name", freq_code.alias("predicted_freq")
    )


def build_accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy of the model and of a majority-class baseline."""
    declared_freq = F.col("declared_freq")
    train_df = predictions.filter(F.col("split_name") == "train")
    majority_label = train_df.agg(F.mode(declared_freq, deterministic=True)).scalar()
    return (
        predictions.filter(F.col("split_name") == "test")
        .withColumn("guess", majority_label)
        .agg(
            F.count("*").alias("test_cnt"),
            F.avg((declared_freq == F.col("predicted_freq")).cast("int")).alias(
                "accuracy"
            ),
            F.avg((declared_freq == F.col("guess")).cast("int")).alias(
                "baseline_accuracy"
            ),
        )
    )

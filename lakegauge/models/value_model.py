"""Entropy weights fitted on a fixed base period, so value indices are comparable across dates."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lakegauge.operators.value import (
    VALUATION_SCORE_COLUMNS,
    index_columns,
    prepare_valuation_scores,
)
from lakegauge.operators.weights import fit_weights
from lakegauge.schemas import DATE, DAY, DOUBLE, TABLE_KEY, schema
from lakegauge.sources.frames import create_small_dataframe
from lakegauge.sources.store import Store

MODEL_SCHEMA = schema(weights=ArrayType(DOUBLE), first_day=DAY, last_day=DAY)


@dataclass(frozen=True)
class ValueModel:
    """Fitted weights for the blank, stability and uniqueness scores, with their base period."""

    weights: list[float]
    first_day: date | None
    last_day: date

    @classmethod
    def fit(cls, scores: DataFrame, last_day: date) -> ValueModel:
        """Fit on the scores up to and including ``last_day``, pooled over dates and projects."""
        base_scores = scores.filter(F.col(DATE) <= last_day)
        first_day = base_scores.agg(F.min(DATE)).first()[0]
        return cls(
            fit_weights(prepare_valuation_scores(base_scores), VALUATION_SCORE_COLUMNS),
            first_day,
            last_day,
        )

    def transform(self, scores: DataFrame) -> DataFrame:
        """Compute the value indices for each table and day using the fitted weights."""
        return prepare_valuation_scores(scores).select(
            *TABLE_KEY, *index_columns(F.lit(self.weights)), DATE
        )

    def save(self, store: Store, name: str) -> None:
        """Save the weights and base period as a single-row table."""
        store.replaced(name, MODEL_SCHEMA).replace(
            create_small_dataframe(store.spark, [asdict(self)], MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, store: Store, name: str) -> ValueModel:
        """Load the model last saved under ``name``."""
        row = store.replaced(name, MODEL_SCHEMA).read().first()
        if row is None:
            raise FileNotFoundError(f"no value model is saved at {store.path(name)}")
        return cls(**row.asDict())

"""Scaling ranges and bin means that are fitted once and applied unchanged to later data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, MapType

from lakegauge.operators.features import (
    BinEdges,
    Range,
    lookup_bin_value,
    fit_bins,
    fit_ranges,
    scaled_value,
)
from lakegauge.schemas import DOUBLE, TEXT, schema
from lakegauge.sources.frames import create_small_dataframe
from lakegauge.sources.store import Store

FEATURE_MAP_TYPE = MapType(TEXT, ArrayType(DOUBLE))
MODEL_SCHEMA = schema(
    ranges=FEATURE_MAP_TYPE, cuts=FEATURE_MAP_TYPE, bin_means=FEATURE_MAP_TYPE
)


@dataclass(frozen=True)
class FeatureScaler:
    """Fitted ranges for min-max scaling, and bin edges and means for smoothing."""

    ranges: dict[str, Range]
    cuts: dict[str, list[float]]
    bin_means: dict[str, list[float | None]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        scale_cols: Sequence[str],
        smoothing_edges: Mapping[str, BinEdges],
    ) -> FeatureScaler:
        """Fit ranges for ``scale_cols`` and bin means for the features in ``smoothing_edges``."""
        bin_edges = {
            feature: [float(edge) for edge in edges]
            for feature, edges in smoothing_edges.items()
        }
        means = {
            feature: fit_bins(df, feature, edges)["mean"]
            for feature, edges in bin_edges.items()
        }
        return cls(fit_ranges(df, scale_cols) if scale_cols else {}, bin_edges, means)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_scaled`` and ``<feature>_smooth``; null where there was no data to fit."""
        scaled = {
            f"{name}_scaled": scaled_value(name, bounds)
            for name, bounds in self.ranges.items()
        }
        smoothed = {
            f"{name}_smooth": lookup_bin_value(name, edges, self.bin_means[name])
            for name, edges in self.cuts.items()
        }
        return df.withColumns(scaled | smoothed)

    def save(self, store: Store, name: str) -> None:
        """Save the scaler as a single-row table."""
        store.replaced(name, MODEL_SCHEMA).replace(
            create_small_dataframe(store.spark, [asdict(self)], MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, store: Store, name: str) -> FeatureScaler:
        """Load the scaler last saved under ``name``."""
        row = store.replaced(name, MODEL_SCHEMA).read().first()
        if row is None:
            raise FileNotFoundError(f"no scaler is saved at {store.path(name)}")
        ranges = {feature: tuple(bounds) for feature, bounds in row.ranges.items()}
        return cls(ranges, row.cuts, row.bin_means)

"""Jobs that train a model, store its predictions and evaluate it against a rule-based baseline."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from lakegauge.functions.dates import parse_run_date
from lakegauge.models import frequency, matching
from lakegauge.sources.scratch import scratch_scope
from lakegauge.sources.store import Store

log = logging.getLogger(__name__)


def predict_update_frequencies(
    store: Store, meta: DataFrame, counts: DataFrame
) -> DataFrame:
    """Predict and store each table's update frequency; write the accuracy to ``frequency_report``."""
    with scratch_scope(store.spark):
        predictions = frequency.predict_frequencies(meta, counts)
        predictions = store.replace("proposed_frequencies", predictions)
    _write_report(
        store, "frequency_report", frequency.build_accuracy_report(predictions)
    )
    return predictions


def match_records(
    store: Store, staging: DataFrame, master: DataFrame, start_date: date | str
) -> DataFrame:
    """Store the predicted person for each record from ``start_date`` on, and a ``match_report``."""
    with scratch_scope(store.spark):
        matches = matching.match_records(staging, master, parse_run_date(start_date))
        matches = store.replace("record_matches", matches, tidy=False)
    _write_report(store, "match_report", matching.match_report(matches))
    return matches


def _write_report(store: Store, name: str, metrics: DataFrame) -> None:
    log.info("%s: %s", name, store.replace(name, metrics).first().asDict())

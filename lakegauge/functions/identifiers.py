"""Format validation for national ids and other personal identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A national id is 17 ASCII digits and a check character; feeds send zeros when it is missing.
NATIONAL_ID_PATTERN = r"\A[0-9]{17}[0-9X]\z"
PLACEHOLDER_PATTERN = r"\A0+\z"

USABLE_KEY_STATUSES = ("valid", "repaired")


def nullify_placeholder(identifier: Column) -> Column:
    """Null out identifiers with no digit from 1 to 9, such as ``N/A`` or all zeros."""
    return F.when(identifier.rlike("[1-9]"), identifier)


def normalise_national_id(national_id: Column) -> Column:
    """Trim surrounding spaces from a national id and convert ``x`` to upper case."""
    return F.replace(F.trim(national_id), F.lit("x"), F.lit("X"))


def classify_national_id(national_id: Column) -> Column:
    """Classify as missing, placeholder, malformed, repaired (valid once normalised) or valid."""
    normalised = normalise_national_id(national_id)
    return (
        F.when(national_id.isNull() | (normalised == ""), "missing")
        .when(normalised.rlike(PLACEHOLDER_PATTERN), "placeholder")
        .when(~normalised.rlike(NATIONAL_ID_PATTERN), "malformed")
        .when(normalised != national_id, "repaired")
        .otherwise("valid")
    )

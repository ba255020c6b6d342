"""Predicates and conversions for individual column values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Up to 18 ASCII digits, which always fit a bigint.
UNSIGNED_INT_PATTERN = r"\A[0-9]{1,18}\z"


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def quoted(*names: str) -> str:
    """Build a backtick-quoted SQL identifier from the given parts."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_string_type(data_type: DataType) -> bool:
    return isinstance(data_type, StringType)


def is_floating_type(data_type: DataType) -> bool:
    return isinstance(data_type, (FloatType, DoubleType))


def is_non_empty(text: Column) -> Column:
    """Return true if the text is neither null nor empty. Whitespace counts as non-empty."""
    return text.isNotNull() & (text != "")


def is_finite(value: Column) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Cast to double, returning null for NaN and infinite values."""
    return F.when(is_finite(value), value.cast("double"))


def parse_unsigned_int(text: Column) -> Column:
    """Parse a digit string as a bigint. Signs, exponents, whitespace and letters yield null."""
    return F.when(text.rlike(UNSIGNED_INT_PATTERN), text.try_cast("bigint"))


def sum_columns(cols: Sequence[Column]) -> Column:
    """Sum columns as a balanced tree, so the expression stays shallow with thousands of terms."""
    if len(cols) <= 1:
        return cols[0] if cols else F.lit(0)
    mid = (len(cols) + 1) // 2
    return sum_columns(cols[:mid]) + sum_columns(cols[mid:])


def collect_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )

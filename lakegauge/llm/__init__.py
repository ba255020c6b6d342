"""Operators that turn raw documents into training data for language models.

Row-wise operators return their input rows with result columns appended. An input column with the
same name as a result column is replaced; all others are unchanged.
Null text is always treated as an empty string, and an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

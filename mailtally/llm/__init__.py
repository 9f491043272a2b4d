"""Operators that turn a collection of texts into training data for language models.

They take a DataFrame with a ``text`` column, plus a ``doc_id`` column where rows need an identifier. Unless an
operator documents otherwise:

* null text is treated as an empty string, and texts are never truncated;
* every input row produces one output row, including duplicates and rows with a null ID;
* other columns pass through, but a column with the same name as an output column is overwritten;
* empty input produces an empty result with the same columns.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator reads ``doc_id`` and ``text``, treats null text as empty,
returns one row per input row and gives duplicate rows the same result. It ignores all other columns
regardless of name, and empty input produces empty output. Functions that filter or clean a corpus
preserve the input columns. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

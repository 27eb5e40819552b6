"""Operators that prepare text for language model training. The rest of the library does not depend on them.

A *document* is a row with an integer ``doc_id`` and a ``text``; other columns are passed through.
An operator that adds a column overwrites any input column of that name and leaves the rest unchanged.
Texts of any length are processed without truncation, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a raw text corpus into training data for language models.

Text operators read the ``doc_id`` and ``text`` columns. Operators that add columns preserve all
input columns, but overwrite any that have the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

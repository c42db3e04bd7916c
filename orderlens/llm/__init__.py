"""Text preprocessing for language model training: deduplication, filtering, scoring, mixing and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. They select only the columns they
need, so extra columns never cause name collisions. Null text is treated as empty, and empty input yields empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

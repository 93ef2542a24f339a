"""Text corpus preparation for language model training: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text`` and ignore all other columns, regardless of name. Unless
documented otherwise, they return one row per input row, including duplicates and null ids, and treat null text as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text for language model training: extraction, filtering, deduplication and tokenisation.

Documents are rows with ``doc_id`` (bigint) and ``text`` columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

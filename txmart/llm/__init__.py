"""Text preprocessing for language model training: filtering, deduplication, scoring, formatting and packing.

Operators take a DataFrame of documents with the columns `doc_id` (an integer) and `text`. Nothing else in
txmart depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""LLM training data preparation: text extraction, scoring, filtering, tokenization and sharding.

The operators take DataFrames of documents with `doc_id` and `text` columns. Nothing else in
tillbook depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

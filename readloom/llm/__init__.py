"""Operators that prepare a text corpus for training language models.

Filtering:      quality_rules, quality_classifier, toxicity, decontamination, credentials
Deduplication:  repeated_passages, jaccard_join
Formatting:     piece_encoding, token_files, preferences
Shared helpers: documents, spans (Spark); arrays, words, workers (inside tasks)

Task code is pickled by value, so this package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

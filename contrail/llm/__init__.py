"""Preparing text corpora for language-model training: filters, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Tasks get the code of these modules with them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

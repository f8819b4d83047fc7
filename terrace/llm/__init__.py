"""Prepare text for language-model training: filter, deduplicate, decontaminate, score and mix.

Functions that run inside tasks are pickled by value, so executors need numpy, pandas, pyarrow,
xxhash and zstandard, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Prepare text corpora for language-model training: filter, deduplicate, mix, tokenise, shard and format.

Nothing else in paysieve depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need paysieve installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

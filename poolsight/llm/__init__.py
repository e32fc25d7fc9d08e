"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize and shard.

Nothing else in the library depends on this package. `queries` applies each operator to the tables
in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle UDF code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training a language model.

They filter, deduplicate, tokenize, pack and shard documents, and search their embeddings. The
rest of the library does not depend on them. ``queries`` applies each to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

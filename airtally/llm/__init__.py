"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenisation."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task. Executors then need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

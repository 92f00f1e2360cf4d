"""Nearest-neighbour operators: the neighbour join, typicality scoring and instance reduction.

Spark partitions the feature space into blocks of bounded size, assigns points to blocks and merges the per-block
results. The NumPy code (``kdtree`` and ``kernels``) only processes one block at a time.
"""

from pyspark import cloudpickle

from tablemill.operators.neighbours import (
    condense,
    expansions,
    far_field,
    halves,
    kdtree,
    kernels,
)

# Pickle these modules by value so they ship with their tasks. Executors need NumPy and Arrow, but not this package.
cloudpickle.register_pickle_by_value(condense)
cloudpickle.register_pickle_by_value(expansions)
cloudpickle.register_pickle_by_value(far_field)
cloudpickle.register_pickle_by_value(halves)
cloudpickle.register_pickle_by_value(kdtree)
cloudpickle.register_pickle_by_value(kernels)

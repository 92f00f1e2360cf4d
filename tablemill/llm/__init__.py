"""Prepare language model training data from a text corpus.

Documents are rows with an integer ``doc_id`` and a ``text``; some operators also read ``lang`` and ``source``.
IDs may be duplicated or null, and null text is treated as empty. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

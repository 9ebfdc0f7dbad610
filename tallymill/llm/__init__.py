"""Operators that prepare text corpora for language model training.

Operators read the `doc_id` and `text` columns unless documented otherwise. Other columns may have
any name: reports ignore them and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Reporting operators select only the
columns they need, so extra columns may have any name. Operators that filter or rewrite documents
preserve all input columns. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

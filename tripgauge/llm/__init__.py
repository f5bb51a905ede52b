"""Operators that prepare a text corpus for training a language model.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless documented
otherwise, null text is treated as empty, ids may be null or duplicated, each input row gets its own
result, empty input yields empty output, and extra columns are ignored or passed through regardless
of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

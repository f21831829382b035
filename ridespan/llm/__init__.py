"""Prepare language model training data from a document corpus.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column; some also use ``lang``
or ``source``. Unless documented otherwise, they return one row per input row: the input columns in
``keep`` (all by default) followed by the output columns, which replace input columns of the same
name. Duplicate rows produce duplicate results, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

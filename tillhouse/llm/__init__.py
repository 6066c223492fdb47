"""Text preprocessing operators for language model training data.

The operators take DataFrames with ``doc_id`` and ``text`` columns. Nothing else in the library
depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

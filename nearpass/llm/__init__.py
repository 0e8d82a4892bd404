"""Text corpus preprocessing operators for language model training.

No other part of the library imports this package. All operators follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Operators that return the input columns overwrite any that share a name with an output column.
  All other columns pass through unchanged, regardless of their names.
* Intermediate results are written to the shared checkpoint directory, so executor loss only requires a retry.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

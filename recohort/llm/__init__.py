"""Text corpus preprocessing for language model training.

The operators extract, label, deduplicate, mix, format and tokenize documents. Each takes and
returns DataFrames. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

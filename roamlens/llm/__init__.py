"""Text preprocessing operators for LLM training data.

Nothing else in the library depends on this package. Its Python kernels are pickled by value and
shipped with each task, so executors only need numpy, pandas, pyarrow and xxhash.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

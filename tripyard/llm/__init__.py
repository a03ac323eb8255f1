"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its executor-side functions are pickled by
value and shipped with each job, so executors only need the third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

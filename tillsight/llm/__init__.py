"""Text corpus preparation for language model training.

Modules in this package are pickled by value with the tasks that use them, so executors do not need
the library installed. Code that runs inside a task therefore must not call the rest of the
library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

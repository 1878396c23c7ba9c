"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its code is pickled by value with each task,
so executors need the dependencies of the ``llm`` extra, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

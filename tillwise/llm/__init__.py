"""Operators that turn raw documents and web pages into training data for language models.

Task functions are pickled by value, so this package need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library depends on this package. Its task code is pickled by value with each job,
so executors need only NumPy, PyArrow and, to write token files, the tokenizers library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

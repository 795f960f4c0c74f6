"""Operators that prepare text, pages, chats and vectors as training data."""

import sys

from pyspark import cloudpickle

# Executors need only NumPy, pandas and PyArrow: the Python that runs there is sent by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparation of training text: tokens, duplicates, languages, filters, packing.

Functions of this package run in Python workers; they are shipped by value, so
workers need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

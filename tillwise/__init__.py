"""Retail analytics on PySpark: invoice line cleaning, plus customer, market basket and repurchase analysis."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

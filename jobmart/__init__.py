"""A job-market data lake on PySpark: from saved web pages to a star schema and its reports."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Term ranking, thread scoring, time-use summaries and tabular machine learning on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to ship the NumPy helpers with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

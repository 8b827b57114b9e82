"""Next-bar direction analytics for price series, as Spark jobs.

``sources`` reads and writes data, ``functions`` holds column expressions, ``operators`` provides
DataFrame transformations, ``models`` fits and applies classifiers, ``plans`` and ``streaming``
compose those into jobs, and ``queries`` runs them over a folder of standard tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few helpers that run in Python workers are serialized with their
# tasks, and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Load, check and analyse multi-sport competition data with PySpark.

``palmares.jobs`` holds the entry points, which take a session and a path. The same work is
available on DataFrames in ``palmares.plans`` and ``palmares.streaming``.
"""

import sys

from pyspark import cloudpickle

# The few Python helpers that run inside tasks travel with the task, so executors don't need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

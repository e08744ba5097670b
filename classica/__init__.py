"""classica: learning, graph and corpus jobs on Spark DataFrames.

Every operator takes and returns DataFrames. Work that grows with the data
(scans, joins, groupings, windows, per-partition numeric reductions) runs on
Spark; only model-sized summaries (a d x d matrix, k centres, a Q table over a
fixed state space) are brought to the driver, behind explicit size guards.
"""

import sys

from pyspark import cloudpickle

# Functions of this package are shipped to executors by value, so executors do
# not need the package installed to run mapInPandas / applyInPandas stages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"

"""cafeflow: retail operations analytics for café chains, built on Spark DataFrames.

Every analysis is a function from DataFrames to a lazy DataFrame, so the same
code runs on a laptop session and on a cluster. ``cafeflow.plans.reports``
binds each analysis to the table folder layout (one Parquet table per name).
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]
__version__ = "0.1.0"

# Ship this package's Python helpers (used inside pandas UDFs) with each task,
# so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

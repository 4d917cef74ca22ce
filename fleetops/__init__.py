"""fleetops: Spark jobs for a platform team's operational data.

Every job is a plain function from DataFrames (or a table folder) to a
DataFrame, built from Spark SQL expressions so Catalyst can push filters to
the Parquet scan, prune columns and plan partial aggregation.  Destructive
work is always a plan table first and a separate, confirmed action second.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions sent to executors carry this package's code with them, so only the
# driver needs it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Credit-risk analytics on Spark: features, boosted trees, scoring with reason codes and drift monitoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so executors need numpy and pyarrow but not an installation of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

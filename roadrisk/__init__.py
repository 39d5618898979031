"""roadrisk: road-safety network screening on Spark.

From a road inventory, crash reports and crash-model coefficients it fills
gaps in traffic volume, merges adjacent similar sections into segments,
places crashes on them by route and milepost, estimates excess crashes with
safety performance functions and empirical Bayes, and publishes graded,
ranked lists with data-quality audits and corrections.
"""

import sys

__version__ = "0.1.0"

try:
    from pyspark import cloudpickle

    # Functions of this package that run on executors (pandas UDFs, workbook
    # parsing and writing) are shipped with the task, so Python workers do not
    # need the package installed or on their path.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

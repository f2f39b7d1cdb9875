"""Cleaning ship position reports, finding where ships stay, and clustering
those stays into hotspots, as Spark DataFrame jobs.

The few operators that run Python on executors (the radius-stay scan and
the streaming speed-stay state) are shipped with their tasks: the package
registers itself with PySpark's cloudpickle to be pickled by value, so
executors need numpy and pandas but not this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"

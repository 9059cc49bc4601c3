"""Training-data operators: language ID, near duplicates, repeated passages,
source mixing, packing, URL filters, web archives, fingerprints, top-k search
and secret scans.

Functions that run inside Python workers are sent to the executors by value,
so a cluster needs the package only on the driver.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

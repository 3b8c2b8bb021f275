"""Tagged time series on Spark: query a binary cell store, align metrics and analyse them."""

import sys

from pyspark import cloudpickle

from windrow.operators.aligning import align, align_asof, align_outer, align_series
from windrow.operators.points import fed_points, fed_readings, select_points
from windrow.request import Request
from windrow.session import build_session
from windrow.sources.exports import export, read_points, write_points
from windrow.sources.outputs import read_published
from windrow.store import Store

__all__ = [
    "Request",
    "Store",
    "align",
    "align_asof",
    "align_outer",
    "align_series",
    "build_session",
    "export",
    "fed_points",
    "fed_readings",
    "read_points",
    "read_published",
    "select_points",
    "write_points",
]

# Pickle the few NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

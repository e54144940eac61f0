"""Making the package's Python task code available to executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_shipped = False


def ship_package(spark: SparkSession | None = None) -> None:
    """Pickle this package's functions by value into Python tasks.

    Executors then need no installed copy of the package; only the standard
    library, pandas, numpy and pyarrow are imported on their side.
    """
    global _shipped
    if not _shipped:
        cloudpickle.register_pickle_by_value(sys.modules["barflow"])
        _shipped = True

"""Spark-native cataloging of Windows executables.

The library finds files through directory index pages and uploaded manifests,
hands out batches balanced between clean and malicious samples, skips files the
catalog already holds, reads the PE headers of downloaded bodies without running
them, and appends one metadata row per stored file to an insert-only catalog.
Every step is a DataFrame-to-DataFrame function, so the same plan runs as a
batch job or inside Structured Streaming.

Importing the package starts no Spark session and touches no files. Python
code that runs on executors (pandas UDFs, Arrow maps) is shipped by value with
each job, so executors need no installed copy of this package.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["schemas"]

"""Ship Python task code by value.

Functions that run inside Spark tasks (``applyInPandas`` kernels, stateful
stream handlers) are pickled together with their module, so executors only
need PySpark, NumPy and pandas installed, not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value from now on."""
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass

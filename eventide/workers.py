"""Shipping Python functions to executors.

Grouped pandas functions run in Python workers on the executors. Modules registered
here are pickled by value with the function, so the jobs run on a cluster where this
package is not installed on the executors.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value when they are sent to executors."""
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass

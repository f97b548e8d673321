"""Ship Python task code by value.

Pandas UDFs and ``mapInPandas`` functions are pickled on the driver. By
default a function defined in an importable module is pickled as a reference,
which requires the package to be installed on every executor. Registering
the defining module for by-value pickling sends the code with the task, so
the library also runs where only the driver has it on its path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

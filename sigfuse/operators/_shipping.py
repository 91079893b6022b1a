"""Ship kernel modules to Python workers by value.

Functions run by ``applyInPandas`` are pickled on the driver.  Registering
their module for pickling by value lets workers run them even where the
package is not installed on the executors.
"""

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

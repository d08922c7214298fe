"""Making Python helpers that run inside tasks available to the workers.

Functions handed to ``mapInPandas`` are pickled by reference when their
module is importable on the driver, which fails on workers where the package
is not installed. Registering the module for pickling by value ships the
helper's code with the task instead.
"""

from __future__ import annotations

import pickle
import sys
import time
import types
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession

#: How long a Python worker keeps a value that its tasks no longer ask for; making one again takes about half a second.
KEPT_SECONDS = 5


def ship_by_value(module_name: str) -> None:
    module = sys.modules[module_name]
    if module_name not in cloudpickle.list_registry_pickle_by_value():
        cloudpickle.register_pickle_by_value(module)


def broadcast_by_value(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast an object with the code of its class; the function returned gives it inside tasks.

    A plain broadcast names the class only, which fails on workers where the
    package is not installed. Call the function once in each task.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def unpacked() -> Any:
        return pickle.loads(packed.value)

    return unpacked


def worker_values() -> dict[str, tuple[float, Any]]:
    """What this Python worker keeps between tasks, each with the time when a task last asked for it.

    Modules shipped by value are new in every task, so their own variables do not last.
    """
    return sys.modules.setdefault("strata_kept_by_worker", types.ModuleType("strata_kept_by_worker")).__dict__.setdefault("values", {})


def kept_by_worker(name: str, make: Callable[[], Any]) -> Any:
    """A value that is made once and kept between tasks, for models and what they remember.

    It stays until :func:`forget_unused` finds that tasks no longer ask for it.
    """
    values = worker_values()
    value = values[name][1] if name in values else make()
    values[name] = time.monotonic(), value
    return value


def forget_unused(seconds: float = KEPT_SECONDS) -> None:
    """Drop kept values that no task has asked for in this time, so that later work has their memory."""
    values = worker_values()
    for name in [n for n, (asked, _) in values.items() if time.monotonic() - asked > seconds]:
        del values[name]


ship_by_value(__name__)

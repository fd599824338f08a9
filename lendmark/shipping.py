"""Serialization support for running Python helpers on executors without installing the package."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value instead of by reference, so they ship with tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

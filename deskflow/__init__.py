"""Spark pipelines that turn raw trade files into P&L and positions."""

import logging
import sys

from pyspark import cloudpickle

logging.getLogger(__name__).addHandler(logging.NullHandler())

# Pickle the few executor-side helpers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

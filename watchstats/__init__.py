"""Validated loads, streaming aggregates and analytics for a movie service, built on PySpark."""

import sys

from pyspark import cloudpickle

from watchstats.database import Database
from watchstats.session import build_session
from watchstats.sources.store import commit, open_database

__all__ = ["Database", "build_session", "commit", "open_database"]

# Pickle the few Python functions that run inside tasks by value, so executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Mirror a portal's monthly datasets as all-string Parquet, incrementally and with provenance."""

import sys

from pyspark import cloudpickle

from mensario.errors import CommitRejected, UntrustedState, UsageError
from mensario.jobs.mirror import Mirror
from mensario.jobs.publish import run
from mensario.plans.options import RunOptions
from mensario.sources.catalog import Catalog
from mensario.sources.tables import Tables
from mensario.storage.repository import Repository

__all__ = [
    "Catalog",
    "CommitRejected",
    "Mirror",
    "Repository",
    "RunOptions",
    "Tables",
    "UntrustedState",
    "UsageError",
    "run",
]

# Pickle the helpers that tasks call by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

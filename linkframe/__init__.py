"""Record linkage on Spark: find the rows in large tables that refer to the same entity."""

import sys

from pyspark import cloudpickle

from linkframe.operators.rules import Rule
from linkframe.plans.blocking_job import BlockingRun, run_blocking
from linkframe.plans.description import (
    Job,
    MasterJob,
    Source,
    load_job,
    load_master_job,
)
from linkframe.plans.linkage_job import run_linkage
from linkframe.plans.master_job import run_master_index
from linkframe.plans.update_job import apply_changes
from linkframe.stores.store import Store

__all__ = [
    "BlockingRun",
    "Job",
    "MasterJob",
    "Rule",
    "Source",
    "Store",
    "apply_changes",
    "load_job",
    "load_master_job",
    "run_blocking",
    "run_linkage",
    "run_master_index",
]

# Pickle the few Python functions that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

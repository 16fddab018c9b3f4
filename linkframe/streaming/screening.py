"""Screen incoming requests against stored reference records, writing one result per request to the ``answers`` table."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkframe.operators.index import RecordIndex
from linkframe.operators.matching import match_members
from linkframe.operators.rules import Rule
from linkframe.plans.description import Job
from linkframe.plans.linkage_job import check_store_matches_job
from linkframe.stores.buckets import fetch_members, read_index
from linkframe.stores.store import Store

_OUTCOME_SQL = """CASE WHEN width = 0 THEN 'no_values' WHEN found IS NULL THEN 'none'
                   WHEN size(found) = 1 THEN 'one' ELSE 'several' END"""


class ScreeningHandler:
    """A batch handler for requests keyed by ``pk``. Rows that share a ``pk`` must be exact duplicates.

    ``register`` is the reference store with the values and buckets of ``job``. ``rules`` standardize requests into
    values of the job's attribute types. Each result has the ``matches`` in ascending order, their ``best_score`` and
    an ``outcome``: no_values, none, one or several.
    """

    def __init__(self, job: Job, register: Store, rules: Sequence[Rule]):
        check_store_matches_job(job, register)
        self._job = job
        self._register = register
        self._index = read_index(register, job.rules, job.cap)
        self._rules = rules

    def __call__(self, store: Store, requests: DataFrame) -> None:
        new_requests = store.unknown("answers", requests.dropDuplicates(["pk"]))
        probes = RecordIndex.build(new_requests, self._rules, self._job.cap)
        # A Store instance disables pruning after a large batch, so each batch uses its own copy.
        members = fetch_members(copy(self._register), self._index, probes.keys())
        matches = (
            match_members(probes, members, self._index, self._job.threshold)
            .groupBy("pk")
            .agg(
                expr("sort_array(collect_list(other_pk)) AS found"),
                F.max("score").alias("best_score"),
            )
        )
        results = probes.values.join(matches, "pk", "left").selectExpr(
            "pk",
            f"{_OUTCOME_SQL} AS outcome",
            "coalesce(found, array()) AS matches",
            "best_score",
        )
        store.put("answers", results, ["pk"])
        store.commit()

"""Helpers for inspecting shuffles and sorts in physical plans."""

from __future__ import annotations


def without_broadcasts(spark):
    """Return a session with auto-broadcast and AQE off, so small tables join like large ones and plans are static."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def find_plan_nodes(df, node_name):
    """Return the output column names and partition count of each physical plan node with the given name."""
    matches = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += _seq_to_list(node.children())
        if node.nodeName() == node_name:
            columns = {field.name() for field in _seq_to_list(node.output())}
            matches.append((columns, node.outputPartitioning().numPartitions()))
    return matches


def get_shuffle_partition_counts(df, column):
    """Return the partition count of each shuffle whose output includes the column."""
    return [
        num_partitions
        for columns, num_partitions in find_plan_nodes(df, "Exchange")
        if column in columns
    ]


def record_first_arguments(monkeypatch, module, function_name):
    """Spy on a module's function and return a list that captures the first argument of each call."""
    captured = []
    original = getattr(module, function_name)

    def spy(first_arg, *args, **kwargs):
        captured.append(first_arg)
        return original(first_arg, *args, **kwargs)

    monkeypatch.setattr(module, function_name, spy)
    return captured


def _seq_to_list(scala_seq):
    return [scala_seq.apply(i) for i in range(scala_seq.size())]

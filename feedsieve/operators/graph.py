"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
Only the final result is retained after the call returns.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from feedsieve.operators.lookup import join_lookup
from feedsieve.storage import MaterializedResult, materialize, temporary_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``(a, b)`` edges with its connected ``component``.

    A component is identified by one of its nodes. Nodes with only self-loops are excluded.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to the member
    of its neighbourhood with the minimum hash, and edges are rewritten between these
    representatives until no edges remain. Each iteration eliminates a constant fraction of the
    nodes regardless of topology, and no neighbourhood is ever collected in one place.
    """
    with ExitStack() as stack:

        def checkpoint(df: DataFrame) -> MaterializedResult:
            return stack.enter_context(temporary_table(df, "graph"))

        mappings: list[DataFrame] = []
        remaining = checkpoint(edges.filter(col("a") != col("b")))
        while remaining.rows or not mappings:
            mappings.append(
                checkpoint(
                    _choose_representatives(remaining.frame, len(mappings))
                ).frame
            )
            remaining = checkpoint(_contract_edges(remaining.frame, mappings[-1]))
        # Compose the mappings in reverse order to keep all but the final joins small.
        components = mappings.pop()
        while mappings:
            components = _relabel(mappings.pop(), "component", "node", components)
            components = checkpoint(components).frame if mappings else components
        return materialize(components, "components").frame


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    # The first iteration orders by node id, so a star centred on its minimum node contracts fully.
    endpoints = (
        struct(
            xxhash64(lit(seed), column) if seed else lit(0), col(column).alias("node")
        )
        for column in "ab"
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("target")
        )
        .groupBy("node")
        .agg(F.min("target")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = _relabel(_relabel(edges, "a", "b", mapping), "b", "a", mapping)
    return (
        relabelled.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _relabel(
    df: DataFrame, column: str, other_column: str, mapping: DataFrame
) -> DataFrame:
    lookup = mapping.select(
        col("node").alias(column), col("component").alias("_target")
    )
    joined = join_lookup(df, lookup, column, spread_by=other_column)
    return joined.select(other_column, coalesce("_target", column).alias(column))


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` by following its ``parent`` pointers.

    A root is a node whose parent is null or is not itself a node. Both results are null for nodes
    that are in a cycle or lead to one. Each iteration doubles the distance covered (pointer
    jumping). A path to a root has a node at every depth, so if an iteration resolves no new nodes,
    only cycles remain and the loop stops.
    """
    nodes = edges.select(col("node").alias("parent"), lit(True).alias("known"))
    is_root = isnull("known")
    state = join_lookup(edges, nodes, "parent", spread_by="node").select(
        "node",
        when(is_root, col("node")).otherwise(col("parent")).alias("ancestor"),
        when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
        is_root.alias("finished"),
    )
    is_finished = col("finished")
    n_unfinished = None
    with ExitStack() as stack:
        while True:
            checkpoint = temporary_table(
                state, "chains", unfinished=count_if(~is_finished)
            )
            state, _, metrics = stack.enter_context(checkpoint)
            if metrics["unfinished"] in (0, n_unfinished):
                break
            n_unfinished = metrics["unfinished"]
            state = state.filter(is_finished).unionByName(_jump_pointers(state))
        roots = state.select(
            "node",
            when(is_finished, col("ancestor")).alias("root"),
            when(is_finished, col("depth")).alias("depth"),
        )
        return materialize(roots, "roots").frame


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Advance each unfinished node's pointer to its ancestor's ancestor."""
    lookup = state.select(
        col("node").alias("ancestor"),
        struct("ancestor", "depth", "finished").alias("next"),
    )
    return join_lookup(
        state.filter(~col("finished")), lookup, "ancestor", spread_by="node"
    ).select(
        "node",
        "next.ancestor",
        (col("depth") + col("next.depth")).alias("depth"),
        "next.finished",
    )

"""Connected components of a graph of any size.

Edges are redirected to smaller nodes until every component is a star around its minimum node, using
the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Each iteration also contracts every Arrow batch locally, which resolves short chains immediately.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.operators.frames import union_by_name
from cohortline.operators.skew import lookup
from cohortline.parallel import register_pickle_by_value
from cohortline.sources.scratch import materialize

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per non-isolated ``node``, with its component's minimum as ``component``."""
    links = _contract(_orient_edges(edges, src_col, dst_col))
    while not _is_star_forest(links):
        links = _contract(_small_star(materialize(_large_star(links))))
    members = links.select("node", F.col("parent").alias("component"))
    roots = members.select(F.col("component").alias("node"), "component").distinct()
    return union_by_name([members, roots])


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``parent``; drop self-loops and duplicates."""
    endpoints = (src_col, dst_col)
    non_loops = edges.filter(F.col(src_col) != F.col(dst_col))
    return non_loops.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    ).distinct()


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    grandparents = _get_min_parents(links).withColumnRenamed("node", "parent")
    rewired = lookup(links, grandparents, "parent", "left")
    return rewired.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    moved = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    rewired = lookup(links, _get_min_parents(links), "node").select(
        moved.alias("moved"), "least"
    )
    return _orient_edges(rewired, "moved", "least")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = links.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("n") > 1)).isEmpty()


def _contract(links: DataFrame) -> DataFrame:
    return materialize(links.mapInArrow(_contract_batches, links.schema))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roots = _find_component_roots(
            zip(batch["node"].to_pylist(), batch["parent"].to_pylist())
        )
        yield pa.record_batch([list(roots), list(roots.values())], schema=batch.schema)


def _find_component_roots(edges: Iterator[tuple]) -> dict:
    """Map each non-root node to the minimum node of its component, using union-find."""
    parents: dict = {}

    def find_root(node: object) -> object:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for src, dst in edges:
        smaller, larger = sorted((find_root(src), find_root(dst)))
        if smaller != larger:
            parents[larger] = smaller
    return {node: find_root(node) for node in parents}

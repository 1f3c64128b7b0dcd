"""Connected components of a graph of any size and diameter.

Each iteration first merges components locally within each partition, which resolves most of a sparse graph at once.
It then applies the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014), which converge on any graph in a number of iterations that is polylogarithmic in its size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from jobmart.sources.workspace import checkpoint

# Maximum number of links that a task buffers in memory.
LINKS_PER_MERGE = 2_000_000


def connected_components(
    edges: DataFrame, links_per_merge: int = LINKS_PER_MERGE
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must consist of two bigint columns. Root nodes have no row of their own in the result.
    """
    links = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    while True:
        links = checkpoint(
            _merge_within_partitions(links.hint("rebalance", "root"), links_per_merge)
        )
        if _has_converged(links):
            return links
        links = _small_star(_large_star(links))


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has an outgoing link."""
    endpoints = links.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, points, is_root)"
    )
    return (
        endpoints.groupBy("id")
        .agg(expr("sum(points) + max(is_root) AS roles"))
        .where("roles > 1")
        .isEmpty()
    )


def _find_min_roots(links: DataFrame) -> DataFrame:
    """Return the smallest root of each node.

    Checkpointed because Spark splits a skewed join only if neither side comes directly from an aggregate.
    """
    return checkpoint(links.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node to its root's smallest root, if there is one."""
    parent_roots = _find_min_roots(links).withColumnRenamed("node", "root")
    return (
        links.join(parent_roots, "root", "left")
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all of its other roots to its smallest root."""
    with_min_root = links.join(_find_min_roots(links), "node")
    return with_min_root.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _merge_within_partitions(links: DataFrame, links_per_merge: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = pa.table(
            {"node": pa.array([], pa.int64()), "root": pa.array([], pa.int64())}
        )
        for batch in batches:
            buffer = pa.concat_tables(
                [buffer, pa.table(batch.columns, schema=buffer.schema)]
            )
            while buffer.num_rows >= links_per_merge:
                yield contract_to_stars(buffer[:links_per_merge])
                buffer = buffer[links_per_merge:]
        yield contract_to_stars(buffer)

    return links.mapInArrow(merge_partition, "node bigint, root bigint")


def contract_to_stars(links: pa.Table) -> pa.RecordBatch:
    """Link each node directly to the smallest node reachable from it, preserving connectivity."""
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in links.columns]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    non_root = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[non_root], "root": nodes[parent[non_root]]})

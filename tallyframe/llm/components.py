"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import materialise


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of each batch replaced by one link from each node to the smallest that it reaches within the batch."""
    for batch in batches:
        above: dict[int, int] = {}

        def top(node: int) -> int:
            while (up := above.setdefault(node, node)) != node:
                above[node] = node = above[up]
            return node

        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
        nodes = [node for node, up in above.items() if node != up]
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(top, nodes), pa.int64())], ["a", "b"])


def _drawn_together(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes: each ``a`` and all its ``b`` with the smallest ``b``.

    A node has one link from each batch at most, so its list stays short
    however many links it had.
    """
    lists = links.mapInArrow(_stars, "a long, b long").groupBy("a").agg(F.collect_set("b").alias("all"))
    drawn = lists.select(F.explode(F.concat("all", F.array("a"))).alias("a"), F.array_min("all").alias("b"))
    return materialise(drawn.where("a <> b"), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links(a, b)`` but the smallest of each component, which names it.

    Nodes are linked ever closer to the smallest node they can reach, first
    the larger neighbours of each node, then the smaller ones, until every
    component is a star.  The rounds grow with the logarithm of the longest
    path.  Links to itself and repeated links change nothing; NULL ends are
    left out.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
    while True:
        now = _drawn_together(ends)
        both = now.select(F.col("a").alias("id"), F.col("b").alias("next")).union(now.select("b", "a"))
        # Written, so that the join with it can split a node that has very many links.
        reach = materialise(both.groupBy("id").agg(F.min("next").alias("least"), F.max("next").alias("most")), "neighbours")
        below = reach.where("least < id")
        if below.where("most > least").isEmpty():
            return below.select("id", F.col("least").alias("component"))
        ends = now.join(below.select(F.col("id").alias("b"), "least"), "b", "left").select("a", F.coalesce("least", "b").alias("b"))

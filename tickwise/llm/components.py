"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; component is the smallest node reachable.

    Alternates two contractions until nothing changes: every node's larger neighbours are linked to its
    smallest neighbour, then its smaller neighbours are. Each pass keeps one edge per link, so the
    table never grows, and the number of passes is logarithmic in the size of the largest component.
    Minima combine before the shuffle, so a node with very many neighbours is no hot key there.
    """
    table = written(edges.filter("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "edges")
    before = None
    while True:
        both = table.unionByName(table.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a AS u", "least(a, m) AS m")
        table = (
            table.join(least, F.col("b") == F.col("u"))  # the larger end of each edge moves to the smaller end's minimum
            .selectExpr("a", "m AS b")
            .distinct()
        )
        least = table.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a AS u", "m")
        table = written(
            table.join(least, F.col("a") == F.col("u"))
            .selectExpr("explode(array(struct(a, m AS b), struct(b AS a, m AS b))) AS e")
            .selectExpr("e.a", "e.b")
            .filter("a <> b")
            .distinct(),
            "edges",
        )
        now = table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return table.selectExpr("a AS node", "b AS component").unionByName(
        table.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )

"""Connected components of a graph given as a table of edges.

Two steps alternate until the edges no longer change. The first links the larger neighbours of every
node to its smallest neighbour, the second links the smaller ones. In the end each node points
straight at the smallest id of its component. The number of rounds grows with the logarithm of the
longest path. Each round is written to the shared folder, so lost executors never repeat earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.sources.sinks import new_output_folder

# 64 bits each: what a broadcast list of ids may take at most.
LISTED_WORDS = 1 << 18


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and return a scan of it."""
    folder = new_output_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def likely_listed(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is among ``ids``, and a few others, without a shuffle of the rows.

    Every listed id sets one of a fixed number of bits, so what is broadcast stays small at any size. Where the
    bits fill up, more rows pass. To be used before an exact join that would otherwise move all rows.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(64 * LISTED_WORDS))
    listed = ids.select(place.alias("place")).groupBy(F.expr("place div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
    return (rows.withColumn("place", place).join(F.broadcast(listed), F.expr("place div 64 = word"))
            .where("getbit(bits, cast(place % 64 as int)) = 1").select(*rows.columns))


def _pair(one: str, other: str, *names: str) -> Column:
    return F.struct(F.col(one).alias(names[0]), F.col(other).alias(names[1]))


def _point(pairs: DataFrame) -> DataFrame:
    """``node, other`` to the edges from all others and the node to the smallest of them."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
    # Adaptive execution splits a hub's rows only in a join whose sides are both shuffled for it,
    # so the small side gives up the partitioning that it has from the grouping.
    return pairs.join(least.repartition("node", "least"), "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``a, b`` (longs) to ``id, component``: every id that has an edge, and the smallest it can reach."""
    links = land(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        # Pairs are turned around within a row: a union would repeat the whole plan before it.
        both = links.select(F.inline(F.array(_pair("a", "b", "node", "other"), _pair("b", "a", "node", "other"))))
        large = _point(both).where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
        small = _point(large.select(F.col("a").alias("node"), F.col("b").alias("other")))
        links = land(small.select(F.inline(F.array(_pair("other", "least", "a", "b"), _pair("node", "least", "a", "b"))))
                     .where("a <> b").distinct(), "edges")
        found = links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if tuple(found) == state:
            break
        state = tuple(found)
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", "id"))

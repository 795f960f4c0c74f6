"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (the component's smallest node) for every node of ``edges`` (long ``a``, ``b``).

    In each round every node joins the neighbour (or itself) that comes first in
    a random order, and the joined nodes become one.  A path of n nodes is gone
    after about log n rounds, and a star after one.  Rounds are written to the shared
    folder, so a lost executor repeats one round at most.  An edge from a node
    to itself makes the node appear; null ends are ignored.
    """
    edges = staged(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).dropna().distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while True:
        edges = edges.where("a <> b")
        if edges.isEmpty():
            break
        turn += 1
        both = edges.union(edges.select("b", "a")).toDF("v", "u")
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("r"), F.col(c).alias("id"))
        first = both.groupBy("v").agg(F.min(rank("u")).alias("best"))
        first = staged(first.select("v", F.least("best", rank("v"))["id"].alias("p")), "parents")
        edges = edges.join(first.toDF("a", "pa"), "a").join(first.toDF("b", "pb"), "b")
        edges = staged(edges.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).where("a <> b").distinct(), "edges")
        labels = labels.join(first.toDF("label", "p"), "label", "left").select("node", F.coalesce("p", "label").alias("label"))
    labels = staged(labels, "labels")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")

"""Tables written once and read several times, and positions counted over all rows."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.session import checkpoint_dir

#: Hash groups that position counting is split into; fixed, so results do not depend on the cluster.
SPREAD = 1024


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the session's shared checkpoint folder.

    Only a local session without such a folder gets a temporary one; a cluster
    session must name a folder that all its machines see.
    """
    root = checkpoint_dir(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = checkpoint_dir(spark, tempfile.mkdtemp(prefix="checkpoints-"))
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to the shared folder, so that later jobs read it instead of computing it again."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_positions(
    df: DataFrame, keys: list[str], order: list[str], into: str, weight: Column | None = None, spread: int = SPREAD
) -> DataFrame:
    """Add ``into``: the sum of ``weight`` (1 by default) over the rows of the same keys that come before.

    Rows are ordered by a hash of the first ``order`` column, then by ``order``.
    Every key is split into ``spread`` hash groups that are ordered separately
    and then shifted by the groups before them, so one key that holds most of
    the rows is still spread over many tasks.  Rows equal in all of ``order``
    are interchangeable.
    """
    weight = F.lit(1).cast("long") if weight is None else weight
    df = df.withColumn("_group", F.pmod(F.xxhash64(order[0]), F.lit(spread)).cast("int")).withColumn("_weight", weight)
    within = Window.partitionBy(*keys, "_group").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = df.groupBy(*keys, "_group").agg(F.sum("_weight").alias("_sum"))
    groups = groups.select(*keys, "_group", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    counted = df.withColumn("_within", F.coalesce(F.sum("_weight").over(within), F.lit(0))).alias("a")
    same = F.col("a._group") == F.col("b._group")
    for k in keys:
        same &= F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
    return counted.join(groups.alias("b"), same).select(
        *(F.col(f"a.{c}") for c in df.columns if c not in ("_group", "_weight", into)),
        (F.col("a._within") + F.col("b._before")).alias(into),
    )

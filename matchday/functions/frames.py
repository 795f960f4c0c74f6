"""Steps on whole tables used by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Deal rows out by ``cols`` to as many tasks as the session shuffles to.

    For rows that each become many: adaptive execution would put them together
    by the small size they have before, and a task would get too much.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)

"""One spelling for every team in the stored raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday import SCOPE
from matchday.functions.names import normal_name
from matchday.plans.store import TableStore

#: Columns of each raw table that hold team names.
TEAM_COLUMNS = {"raw_matches": ("home_team", "away_team"), "raw_player_stats": ("team",), "raw_team_stats": ("team",)}


def spellings(table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``text``, and per scope the ``rows`` and ``cells`` that hold it."""
    cells = reduce(lambda x, y: x + y, (F.col(c).eqNullSafe(F.col("text")).cast("int") for c in columns))
    held = table.select(*SCOPE, *columns, F.explode(F.array_distinct(F.array(*columns))).alias("text")).where("text IS NOT NULL")
    return held.groupBy(*SCOPE, "text").agg(F.count("*").alias("rows"), F.sum(cells).alias("cells"))


def replacements(used: DataFrame) -> DataFrame:
    """``old_name`` and ``new_name`` of every spelling that gives way to a more common one; ties go to the smaller text."""
    texts = used.groupBy("text").agg(F.sum("cells").alias("cells")).withColumn("team", normal_name("text"))
    kept = texts.groupBy("team").agg(F.min(F.struct(-F.col("cells"), "text"))["text"].alias("new_name"))
    return texts.join(kept, "team").where("text <> new_name").select(F.col("text").alias("old_name"), "new_name")


def renamed(table: DataFrame, columns: tuple[str, ...], names: DataFrame) -> DataFrame:
    """``table`` with the old names in ``columns`` replaced; all else stays."""
    out = table
    for c in columns:
        new = names.select(F.col("old_name").alias("_old"), F.col("new_name").alias("_new"))
        out = out.join(new, F.col(c) == F.col("_old"), "left").withColumn(c, F.coalesce("_new", c)).drop("_old", "_new")
    return out


def unify_team_names(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Store the raw ``tables`` with one name per team, and return what was replaced in each table and scope.

    Spellings that differ in case, spacing or Unicode form are one team, and its
    name is the spelling found in most cells of all tables.  The votes are counted
    per spelling before they are compared, so a team named in most rows costs no
    more than another.  The given tables are only read; each stored one is a new
    version that counts once it is complete.
    """
    used = [spellings(tables[t], columns).withColumn("table_name", F.lit(t)) for t, columns in TEAM_COLUMNS.items()]
    used = store.stage(reduce(DataFrame.unionByName, used), "spellings")
    names = store.stage(replacements(used), "replacements")
    for t, columns in TEAM_COLUMNS.items():
        store.replace(renamed(tables[t], columns, names), t)
    return used.join(names, F.col("text") == F.col("old_name")).select("table_name", *SCOPE, "old_name", "new_name", "rows")

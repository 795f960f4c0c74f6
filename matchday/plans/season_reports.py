"""One report file per league season, with everything a dashboard shows of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday import SCOPE
from matchday.plans.store import TableStore

#: Lists of a report: the fields of their entries, and the fields that order them where those are others.
LISTS = {
    "standings": ("position", "team_name", "points", "wins", "draws", "losses", "goals_scored", "win_rate"),
    "rounds": ("round", "matches", "avg_total_goals"),
    "venues": ("team_name", "home_games", "home_wins", "away_games", "away_wins"),
    "correlations": ("metric_name", "correlation_value", "sample_size"),
    "scorers": ("rank", "raw_id", "player_name", "team", "goals"),
}


def _entries(table: DataFrame, name: str) -> DataFrame:
    """One row per league season with the list ``name`` of its rows in ``table``, in order."""
    order: list[Column] = []
    if name == "rounds":  # numbered rounds first
        order = [F.col("round_no").isNull().alias("unnumbered"), F.col("round_no")]
    keyed = F.struct(F.struct(*order, *LISTS[name][:2]).alias("order"), F.struct(*LISTS[name]).alias("entry"))
    return table.groupBy(*SCOPE).agg(F.array_sort(F.collect_list(keyed))["entry"].alias(name))


def season_reports(totals: DataFrame, **tables: DataFrame) -> DataFrame:
    """Each row of ``totals`` with the lists of ``LISTS``, whose rows ``tables`` holds; a list without rows is empty.

    A list holds the teams, rounds or leading scorers of one season.  The parts
    are put together by one grouping, not by a join for each list.
    """
    figures = [c for c in totals.columns if c not in SCOPE]
    parts = [totals.select(*SCOPE, F.struct(*figures).alias("totals")), *(_entries(tables[name], name) for name in LISTS)]
    joined = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    found = joined.groupBy(*SCOPE).agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("totals", *LISTS)))
    return found.where("totals IS NOT NULL").select(*SCOPE, "totals.*", *(F.coalesce(c, F.array()).alias(c) for c in LISTS))


def write_season_reports(store: TableStore, reports: DataFrame) -> DataFrame:
    """Write each of ``reports`` as a JSON file in a folder of its league season, and return them.

    A later run replaces the files of the seasons it reports on.  NULL values are
    written as null.
    """
    reports = store.stage(reports, "season_reports")
    folders = [f"{c}_folder" for c in SCOPE]
    files = reports.withColumns({f: F.col(c) for f, c in zip(folders, SCOPE, strict=True)})
    files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("ignoreNullFields", "false").partitionBy(*folders).json(
        store.path("season_reports")
    )
    return reports

"""When the places of a league season were decided."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday import SCOPE
from matchday.functions import spread
from matchday.operators.analytics import sides

TEAM = [*SCOPE, "team_name"]


def season_deciders(matches: DataFrame, places: int = 4) -> DataFrame:
    """Day on which each team was sure of one of the first ``places`` of its season, or out of reach of them.

    A team's best is its points so far plus three for each match still to come.
    It is safe once fewer than ``places`` others can still reach its points, and
    out once that many have more points than its best.  Only points count: teams
    level across the cut at the end get neither day.

    Both questions need one value per day, not pairs of teams: the best that is
    next after the first ``places`` of them, and the lowest points among the first.
    The table of teams and days grows with the teams, as a season has few days.
    """
    if places < 1:
        raise ValueError("places must be at least 1")
    daily = sides(matches).groupBy(*TEAM, "match_date").agg(F.sum("points").alias("won"), F.count("*").alias("played"))
    days = daily.groupBy(*SCOPE).agg(F.array_sort(F.collect_set("match_date")).alias("days"))
    teams = daily.groupBy(*TEAM).agg(
        F.map_from_entries(F.collect_list(F.struct("match_date", F.struct("won", "played")))).alias("by_day"),
        F.sum("played").alias("matches"),
    )
    # Each row becomes one per day below, so the rows are spread before.
    states = spread(teams.join(days, list(SCOPE)), *SCOPE).select(*TEAM, "matches", "by_day", F.explode("days").alias("day"))
    states = states.select(*TEAM, "matches", "day", F.element_at("by_day", F.col("day")).alias("of_day"))
    so_far = Window.partitionBy(*TEAM).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.sum(F.coalesce(f"of_day.{c}", F.lit(0))).over(so_far)
    states = states.withColumns({"points": total("won"), "left": F.col("matches") - total("played")})
    states = states.select(*TEAM, "day", "points", (F.col("points") + 3 * F.col("left")).alias("best"))

    everyone = Window.partitionBy(*SCOPE, "day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    states = states.withColumns({
        "chaser": F.nth_value("best", places + 1).over(everyone.orderBy(F.desc("best"))),
        "cut": F.nth_value("points", places).over(everyone.orderBy(F.desc("points"))),
    })
    safe = F.col("chaser").isNull() | (F.col("chaser") < F.col("points"))
    return states.groupBy(*TEAM).agg(
        F.max("points").cast("int").alias("points"),
        F.min(F.when(safe, F.col("day"))).alias("safe_date"),
        F.min(F.when(F.col("cut") > F.col("best"), F.col("day"))).alias("out_date"),
    )

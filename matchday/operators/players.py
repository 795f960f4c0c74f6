"""Player season lines set against other lines: same position, and other seasons.

Both jobs take the lines of ``cleaning.player_lines`` and compare counts, not
pairs of lines, so their work grows with the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday import SCOPE

#: Metrics counted per minute played; pass accuracy is compared as it is.
PER_MINUTE = ("goals", "assists", "shots")
GROUP = [*SCOPE, "position"]


def position_benchmarks(lines: DataFrame, min_minutes: int = 900) -> DataFrame:
    """Percentile of each regular player among the others of the position in the season, per metric.

    A line with several positions gets a row for each.  Players of equal value
    count half.  A percentile is NULL for a line without a value, or whose peers
    have none.

    Lines are first counted per distinct value.  Counts and minutes of one season are
    small whole numbers, so a position's distinct values stay few however many
    lines it has, and only they are put in order.
    """
    if min_minutes < 1:
        raise ValueError("min_minutes must be at least 1")
    parts = F.array_distinct(F.transform(F.split("position", ","), lambda p: F.trim(p)))
    regular = lines.where(F.col("minutes_played") >= min_minutes).withColumn("position", F.explode(F.filter(parts, lambda p: p != "")))
    rates = [(c, F.col(c).cast("double") / F.col("minutes_played")) for c in PER_MINUTE]
    rates.append(("pass_accuracy", F.col("pass_accuracy").cast("double")))
    own = ["raw_id", *GROUP, "player_name", "team"]
    values = regular.select(*own, F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in rates))).alias("m"))
    values = values.select(*own, "m.*")

    metric = Window.partitionBy(*GROUP, "metric")
    below = metric.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    counts = values.groupBy(*GROUP, "metric", "value").agg(F.count("*").alias("n")).select(
        *GROUP, "metric", "value", (F.sum("n").over(metric) - 1).alias("peers"),
        F.when(
            F.col("value").isNotNull(),
            100 * (F.coalesce(F.sum(known).over(below), F.lit(0)) + (F.col("n") - 1) / 2) / F.nullif(F.sum(known).over(metric) - 1, F.lit(0)),
        ).alias("pct"),
    )
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"c.{c}")) for c in (*GROUP, "metric", "value")]
    found = values.alias("v").join(counts.alias("c"), same).select(*(F.col(f"v.{c}") for c in (*own, "metric")), "peers", "pct")
    return found.groupBy(*own, "peers").agg(
        *(F.max(F.when(F.col("metric") == m, F.col("pct"))).alias(f"{m}_pct") for m, _ in rates)
    ).select("raw_id", *GROUP, "player_name", "team", "peers", *(f"{m}_pct" for m, _ in rates))


def player_season_consistency(lines: DataFrame) -> DataFrame:
    """Each line beside the same player's lines in other scopes, and the other seasons that repeat it exactly.

    A line that another season of the competition has with the same figures may
    have been loaded under the wrong season.  Namesakes count as one player.
    Copies within a season are gone, so a group of equal lines has at most one
    from each season.
    """
    facts = ("goals", "minutes_played")
    sums = [f(c).alias(f"{c}_{n}") for c in facts for n, f in (("sum", F.sum), ("known", F.count))]
    scoped = lines.groupBy("player_name", *SCOPE).agg(F.count("*").alias("n"), *sums)
    names = [c for c in scoped.columns if c not in ("player_name", *SCOPE)]
    everywhere = Window.partitionBy("player_name")
    other = scoped.select("player_name", *SCOPE, *((F.sum(F.coalesce(c, F.lit(0))).over(everywhere) - F.coalesce(c, F.lit(0))).alias(c) for c in names))
    other = other.select(
        "player_name", *SCOPE, F.col("n").alias("other_lines"),
        *(F.when(F.col(f"{c}_known") > 0, F.col(f"{c}_sum")).alias(f"other_{c.split('_')[0]}") for c in facts),
    )

    values = [c for c in lines.columns if c not in ("raw_id", "season", "scraped_at")]
    equal = lines.groupBy(*values).agg(F.collect_list(F.struct("season", "raw_id")).alias("equal"))
    each = equal.select(*values, F.col("equal.season").alias("seasons"), F.explode("equal").alias("line")).select(
        "line.raw_id", "competition", "line.season", "player_name", "team", "goals", F.col("minutes_played").alias("minutes"),
        F.array_sort(F.array_except("seasons", F.array("line.season"))).alias("same_line_seasons"),
    )
    return each.join(other, ["player_name", *SCOPE]).select(
        "raw_id", *SCOPE, "player_name", "team", "goals", "minutes", "other_lines", "other_goals", "other_minutes", "same_line_seasons"
    )

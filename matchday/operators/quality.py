"""Data-quality checks of the star schema, and sketch-based summaries.

The warehouse has no database constraints, so ``warehouse_constraints``
counts their violations instead: NULLs in required columns, rows in key
groups larger than one, and foreign keys that point nowhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that must hold a value, columns whose values must differ, and columns that refer to a key.
NOT_NULL = ("dim_teams.team_name", "dim_players.player_name", "dim_date.full_date")
UNIQUE = (
    "dim_teams.team_id",
    "dim_teams.team_name",
    "dim_players.player_id",
    "dim_date.date_id",
    "dim_date.full_date",
    "fact_matches.match_id",
    "fact_player_stats.stat_id",
    "fact_team_stats.stat_id",
)
FOREIGN_KEYS = {
    "dim_players.team_id": "dim_teams.team_id",
    "fact_matches.date_id": "dim_date.date_id",
    "fact_matches.home_team_id": "dim_teams.team_id",
    "fact_matches.away_team_id": "dim_teams.team_id",
    "fact_player_stats.player_id": "dim_players.player_id",
    "fact_player_stats.team_id": "dim_teams.team_id",
    "fact_team_stats.team_id": "dim_teams.team_id",
}


def warehouse_constraints(
    dim_teams: DataFrame,
    dim_players: DataFrame,
    dim_date: DataFrame,
    fact_matches: DataFrame,
    fact_player_stats: DataFrame,
    fact_team_stats: DataFrame,
) -> DataFrame:
    """Violation counts of the eighteen not-null, unique and foreign-key rules.

    Every table is read once and gives its checked values.  They are counted per value
    and column, with a foreign key's values among those of the key it refers to,
    so one grouping shows NULLs, repeated keys and references without a key.
    """
    tables = {
        "dim_teams": dim_teams,
        "dim_players": dim_players,
        "dim_date": dim_date,
        "fact_matches": fact_matches,
        "fact_player_stats": fact_player_stats,
        "fact_team_stats": fact_team_stats,
    }
    checked = list(dict.fromkeys([*UNIQUE, *NOT_NULL, *FOREIGN_KEYS]))

    def value(column: str):
        v = F.col(column.split(".")[1]).cast("string")
        if column not in UNIQUE and column not in FOREIGN_KEYS:  # only NULLs matter
            v = F.when(v.isNotNull(), "")
        return F.struct(F.lit(FOREIGN_KEYS.get(column, column)).alias("key"), v.alias("value"), F.lit(column).alias("column"))

    values = [t.select(F.inline(F.array(*(value(c) for c in checked if c.split(".")[0] == name)))) for name, t in tables.items()]
    counts = reduce(DataFrame.unionByName, values).groupBy("key", "value").agg(*(F.count_if(F.col("column") == c).alias(c) for c in checked))

    rows, known = (lambda c: F.col(f"`{c}`")), F.col("value").isNotNull()
    rules = [(c, "not_null", ~known) for c in NOT_NULL]
    rules += [(c, "unique", rows(c) > 1) for c in UNIQUE]
    rules += [(c, "foreign_key", known & (rows(key) == 0)) for c, key in FOREIGN_KEYS.items()]
    found = counts.agg(*(F.coalesce(F.sum(F.when(broken, rows(c))), F.lit(0)).alias(f"n{i}") for i, (c, _, broken) in enumerate(rules)))
    named = [
        F.struct(
            F.lit(c.split(".")[0]).alias("table_name"), F.lit(c.split(".")[1]).alias("column_name"), F.lit(rule).alias("rule"),
            F.col(f"n{i}").alias("violations"),
        )
        for i, (c, rule, _) in enumerate(rules)
    ]
    return found.select(F.inline(F.array(*named)))


def attendance_quantiles(matches: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate attendance quantiles per competition (rank error about 1/accuracy).

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    shuffle carries one small sketch per competition and map task.
    """
    qs = [float(q) for q in quantiles]
    agg = matches.where(F.col("attendance").isNotNull()).groupBy("competition").agg(
        F.count("*").alias("n"),
        F.percentile_approx("attendance", qs, accuracy).alias("_values"),
    )
    return agg.select(
        "competition",
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("value"))
        ),
        "n",
    ).select("competition", F.col("q").cast("double"), F.col("value").cast("int"), "n")


def distinct_players_estimate(raw_players: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line count and HyperLogLog++ estimate of distinct player names per competition."""
    return raw_players.groupBy("competition").agg(
        F.count("*").alias("lines"),
        F.approx_count_distinct("player_name", rsd).alias("distinct_players"),
    )

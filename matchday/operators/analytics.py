"""Analytics layer: team sides, league tables, win factors, player scores, correlations.

Joining each match to a team with ``home OR away`` can only be planned as a
nested-loop join.  ``team_sides`` instead unpivots every
match into its two sides with ``inline(array(home, away))``: a Generate node,
linear in the matches, with no shuffle.  League tables are then one grouped
aggregation over the sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday import SCOPE
from matchday.functions import exact_mean, exact_pct
from matchday.operators.warehouse import (
    known_team_lines,
    player_combinations,
    player_key,
    season_team_stats,
    team_key,
)


def outcome_points(outcome: str = "outcome"):
    """Points of a side's outcome: 3 for W, 1 for D, 0 for L."""
    return F.when(F.col(outcome) == "W", 3).when(F.col(outcome) == "D", 1).otherwise(0)

SIDE_COLUMNS = (
    "raw_id",
    "competition",
    "season",
    "match_date",
    "round",
    "team_name",
    "opponent",
    "is_home",
    "goals_for",
    "goals_against",
    "xg_for",
    "xg_against",
    "outcome",
    "points",
)


def sides(matches: DataFrame) -> DataFrame:
    """Both sides of every match fact row, with the match and team keys kept."""

    def side(team, opp, is_home, gf, ga, xf, xa, win_label, loss_label):
        outcome = (
            F.when(F.col("result") == win_label, "W").when(F.col("result") == loss_label, "L").otherwise("D")
        )
        return F.struct(
            F.col(team).alias("team_name"),
            F.col(opp).alias("opponent"),
            F.lit(is_home).alias("is_home"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
            F.col(xf).alias("xg_for"),
            F.col(xa).alias("xg_against"),
            outcome.alias("outcome"),
        )

    home = side("home_team", "away_team", True, "home_goals", "away_goals", "home_xg", "away_xg", "HOME_WIN", "AWAY_WIN")
    away = side("away_team", "home_team", False, "away_goals", "home_goals", "away_xg", "home_xg", "AWAY_WIN", "HOME_WIN")
    return matches.select(
        "raw_id",
        "match_id",
        *SCOPE,
        "match_date",
        "round",
        "result",
        F.inline(F.array(home, away)),
    ).withColumn("points", outcome_points())


def team_sides(matches: DataFrame) -> DataFrame:
    """Two rows per match fact: each team's view of the match (the published columns)."""
    return sides(matches).select(*SIDE_COLUMNS)


def _count_outcome(label: str):
    return F.count_if(F.col("outcome") == label)


def team_stat_means(team_facts: DataFrame) -> DataFrame:
    """Mean possession and PPDA per team and scope over all its team stat rows."""
    return team_facts.groupBy(*SCOPE, "team_name").agg(
        exact_mean(F.sum("possession"), F.count("possession")).alias("avg_possession"),
        exact_mean(F.sum("ppda"), F.count("ppda"), 6, 2).alias("avg_ppda"),
    )


def team_performance(matches: DataFrame, team_facts: DataFrame) -> DataFrame:
    """League table per scope: results, goals, points, win rate and means.

    One aggregation over the sides; team stats are averaged per team before
    the join, so several stat rows never multiply the match totals.
    """
    table = sides(matches).groupBy(*SCOPE, "team_name").agg(
        F.count("*").alias("matches_played"),
        _count_outcome("W").alias("wins"),
        _count_outcome("D").alias("draws"),
        _count_outcome("L").alias("losses"),
        F.sum("goals_for").alias("goals_scored"),
        F.sum("goals_against").alias("goals_conceded"),
        F.sum(F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        exact_mean(F.sum("xg_for"), F.count("xg_for")).alias("avg_xg_for"),
        exact_mean(F.sum("xg_against"), F.count("xg_against")).alias("avg_xg_against"),
    )
    joined = table.join(team_stat_means(team_facts), [*SCOPE, "team_name"], "left")
    return joined.select(
        *SCOPE,
        "team_name",
        team_key("team_name").alias("team_id"),
        F.col("matches_played").cast("int").alias("matches_played"),
        F.col("wins").cast("int").alias("wins"),
        F.col("draws").cast("int").alias("draws"),
        F.col("losses").cast("int").alias("losses"),
        F.col("goals_scored").cast("int").alias("goals_scored"),
        F.col("goals_conceded").cast("int").alias("goals_conceded"),
        F.col("goal_diff").cast("int").alias("goal_diff"),
        (F.col("wins") * 3 + F.col("draws")).cast("int").alias("points"),
        exact_pct("wins", "matches_played").alias("win_rate"),
        "avg_xg_for",
        "avg_xg_against",
        "avg_possession",
        "avg_ppda",
    )


STANDING_COLUMNS = (
    "competition",
    "season",
    "position",
    "team_name",
    "matches_played",
    "wins",
    "draws",
    "losses",
    "goals_scored",
    "goals_conceded",
    "goal_diff",
    "points",
    "win_rate",
)


def number_positions(table: DataFrame) -> DataFrame:
    """Add ``position``: row number per scope by points descending, then name."""
    w = Window.partitionBy(*SCOPE).orderBy(F.desc("points"), F.asc("team_name"))
    return table.withColumn("position", F.row_number().over(w))


def league_standings(performance: DataFrame) -> DataFrame:
    """Ordered league table per scope; ties broken by team name (code points)."""
    return number_positions(performance).select(*STANDING_COLUMNS)


def win_factors(matches: DataFrame, team_facts: DataFrame) -> DataFrame:
    """One row per match side: result, xG difference and the team's stats row.

    The stats row is the team's line for that very match when one is linked,
    else its season line.  Two left equi-joins, both on unique keys.
    """
    stat_cols = ("possession", "shot_accuracy", "ppda", "corners", "fouls")
    linked = team_facts.where(F.col("match_raw_id").isNotNull()).select(
        F.col("match_raw_id").alias("raw_id"),
        "team_name",
        F.lit(True).alias("_linked"),
        *[F.col(c).alias(f"_l_{c}") for c in stat_cols],
    )
    season = season_team_stats(team_facts).select(
        *SCOPE, "team_name", *[F.col(c).alias(f"_s_{c}") for c in stat_cols]
    )
    joined = (
        sides(matches)
        .join(linked, ["raw_id", "team_name"], "left")
        .join(season, [*SCOPE, "team_name"], "left")
    )
    result = F.when(F.col("outcome") == "W", "WIN").when(F.col("outcome") == "L", "LOSS").otherwise("DRAW")
    pick = {c: F.when(F.col("_linked"), F.col(f"_l_{c}")).otherwise(F.col(f"_s_{c}")).alias(c) for c in stat_cols}
    return joined.select(
        "raw_id",
        "match_id",
        *SCOPE,
        "team_name",
        team_key("team_name").alias("team_id"),
        result.alias("result"),
        (F.col("xg_for") - F.col("xg_against")).cast("decimal(5,2)").alias("xg_diff"),
        pick["possession"],
        pick["shot_accuracy"],
        pick["ppda"],
        pick["corners"],
        pick["fouls"],
        "is_home",
    )


def match_summary(matches: DataFrame) -> DataFrame:
    """Readable match rows with the xG difference."""
    return matches.select(
        "raw_id",
        "match_id",
        *SCOPE,
        "match_date",
        "round",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        "home_xg",
        "away_xg",
        (F.col("home_xg") - F.col("away_xg")).cast("decimal(5,2)").alias("xg_diff"),
        "result",
        "attendance",
    )


def team_season_stats(matches: DataFrame, team_facts: DataFrame) -> DataFrame:
    """Per team and scope, means of its per-match stat lines linked to matches.

    Results come from the team's side of the same match; a line of a team
    that did not play that match has no side and counts as no result.
    """
    lines = team_facts.where(F.col("match_raw_id").isNotNull())
    outcome = sides(matches).select(F.col("raw_id").alias("match_raw_id"), "team_name", "outcome")
    joined = lines.join(outcome, ["match_raw_id", "team_name"], "left")

    def mean(c):
        return F.avg(F.col(c).cast("double"))

    return joined.groupBy(*SCOPE, "team_name").agg(
        F.count_distinct("match_raw_id").alias("matches_played"),
        mean("possession").alias("avg_possession"),
        mean("xg").alias("avg_xg"),
        mean("xg_against").alias("avg_xg_against"),
        F.avg((F.col("xg") - F.col("xg_against")).cast("double")).alias("avg_xg_diff"),
        mean("ppda").alias("avg_ppda"),
        mean("shot_accuracy").alias("avg_shot_accuracy"),
        _count_outcome("W").alias("wins"),
        _count_outcome("D").alias("draws"),
        _count_outcome("L").alias("losses"),
    )


def _line_sums(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Sums and counts per key from which every player score follows exactly."""
    row_accuracy = F.when(
        F.col("shots") > 0,
        F.col("shots_on_target").cast("decimal(20,0)") * 100 / F.col("shots").cast("decimal(20,0)"),
    )
    return lines.groupBy(*keys).agg(
        F.count("*").alias("matches_played"),
        F.sum("goals").alias("goals"),
        F.sum("assists").alias("assists"),
        F.sum("pass_accuracy").alias("_pa_sum"),
        F.count("pass_accuracy").alias("_pa_n"),
        F.sum(row_accuracy).alias("_sa_sum"),
        F.count(row_accuracy).alias("_sa_n"),
    )


IMPACT_COLUMNS = (
    "player_id",
    "player_name",
    "team_name",
    "position",
    "team_id",
    "matches_played",
    "goals",
    "assists",
    "goal_contributions",
    "avg_pass_accuracy",
    "avg_shot_accuracy",
    "win_rate_when_plays",
    "impact_score",
)


def _impact_columns(df: DataFrame, score_type: str = "decimal(6,2)") -> DataFrame:
    pa_mean = F.when(F.col("_pa_n") > 0, F.col("_pa_sum") / F.col("_pa_n").cast("decimal(20,0)"))
    score = F.when(
        F.col("goals").isNotNull() & F.col("assists").isNotNull(),
        F.round(
            F.col("goals").cast("decimal(20,0)") * 3
            + F.col("assists").cast("decimal(20,0)") * 2
            + F.coalesce(pa_mean, F.lit(0).cast("decimal(20,0)")) * F.lit(0.1).cast("decimal(2,1)"),
            2,
        ),
    )
    return df.select(
        "player_id",
        "player_name",
        "team_name",
        "position",
        team_key("team_name").alias("team_id"),
        F.col("matches_played").cast("int").alias("matches_played"),
        F.col("goals").cast("int").alias("goals"),
        F.col("assists").cast("int").alias("assists"),
        (F.col("goals") + F.col("assists")).cast("int").alias("goal_contributions"),
        exact_mean("_pa_sum", "_pa_n").alias("avg_pass_accuracy"),
        F.round(F.when(F.col("_sa_n") > 0, F.col("_sa_sum") / F.col("_sa_n").cast("decimal(20,0)")), 2)
        .cast("decimal(5,2)")
        .alias("avg_shot_accuracy"),
        F.lit(None).cast("decimal(5,2)").alias("win_rate_when_plays"),
        score.cast(score_type).alias("impact_score"),
    )


def player_impact(raw_players: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Score per player dimension row over its name-matched fact rows.

    A dimension row's name-matched facts are exactly the known-team lines of
    that name, so the lines are summed per name first and the sums joined to
    the dimension rows: the work is linear in the lines and never builds the
    name-by-name pairs.
    """
    per_name = _line_sums(known_team_lines(raw_players, raw_matches), ["player_name"])
    dims = player_combinations(raw_players, raw_matches).withColumn(
        "player_id", player_key("player_name", "team_name", "position")
    )
    return _impact_columns(dims.join(per_name, "player_name"), "decimal(13,2)")


def player_impact_by_identity(raw_players: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Score per player dimension row over its own season lines only."""
    lines = known_team_lines(raw_players, raw_matches).withColumnRenamed("team", "team_name")
    per_identity = _line_sums(lines, ["player_name", "team_name", "position"])
    return _impact_columns(per_identity.withColumn("player_id", player_key("player_name", "team_name", "position")))


PROFILE_METRICS = (
    "points",
    "win_rate",
    "goals_scored",
    "goals_conceded",
    "goal_diff",
    "possession",
    "shots",
    "shots_on_target",
    "shot_accuracy",
    "fouls",
    "offsides",
)


def team_profile(performance: DataFrame, team_facts: DataFrame) -> DataFrame:
    """League table rows joined with each team's season stats line (inner)."""
    season = season_team_stats(team_facts).select(
        *SCOPE, "team_name", "shots", "shots_on_target", "fouls", "offsides", "deep_completions", "shot_accuracy"
    )
    return performance.join(season, [*SCOPE, "team_name"]).select(
        *SCOPE,
        "team_name",
        "matches_played",
        "wins",
        "draws",
        "losses",
        "goals_scored",
        "goals_conceded",
        "goal_diff",
        "points",
        "win_rate",
        F.col("avg_possession").alias("possession"),
        "shots",
        "shots_on_target",
        "fouls",
        "offsides",
        "deep_completions",
        "shot_accuracy",
    )


def _pearson(n, sxy, sxx, syy, same):
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    # least/greatest skip NULLs, so clamp only defined values.
    r = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return F.when(same & r.isNotNull(), F.lit(1.0)).otherwise(r)


def pair_moments(df: DataFrame, keys: list[str], pairs: list[tuple[str, str]]) -> DataFrame:
    """Co-moments of metric pairs per key: one Generate, one grouped aggregation.

    Each row fans out to one (metric_a, metric_b, x, y) record per pair; the
    aggregation combines map-side, so the shuffle carries one small buffer per
    key and pair.  ``regr_*`` aggregates use only rows where both are set.
    """
    recs = [
        F.struct(
            F.lit(a).alias("metric_a"),
            F.lit(b).alias("metric_b"),
            F.col(a).cast("double").alias("x"),
            F.col(b).cast("double").alias("y"),
        )
        for a, b in pairs
    ]
    return (
        df.select(*keys, F.inline(F.array(*recs)))
        .groupBy(*keys, "metric_a", "metric_b")
        .agg(
            F.regr_count("y", "x").alias("n"),
            F.regr_sxy("y", "x").alias("sxy"),
            F.regr_sxx("y", "x").alias("sxx"),
            F.regr_syy("y", "x").alias("syy"),
        )
        .withColumn("r", _pearson(F.col("n"), F.col("sxy"), F.col("sxx"), F.col("syy"), F.col("metric_a") == F.col("metric_b")))
    )


def correlation_matrix(profile: DataFrame, metrics: tuple[str, ...] = PROFILE_METRICS) -> DataFrame:
    """Pearson correlation of every ordered metric pair per scope (diagonal included).

    Unordered pairs are computed once and mirrored, so r(a, b) = r(b, a)
    exactly; r(a, a) is 1 wherever it is defined.
    """
    pairs = [(a, b) for i, a in enumerate(metrics) for b in metrics[i:]]
    m = pair_moments(profile, list(SCOPE), pairs)
    forward = F.struct(F.col("metric_a").alias("a"), F.col("metric_b").alias("b"))
    backward = F.struct(F.col("metric_b").alias("a"), F.col("metric_a").alias("b"))
    both = F.when(F.col("metric_a") == F.col("metric_b"), F.array(forward)).otherwise(F.array(forward, backward))
    return m.select(*SCOPE, "r", "n", F.inline(both)).select(
        *SCOPE,
        F.col("a").alias("metric_a"),
        F.col("b").alias("metric_b"),
        "r",
        F.col("n").cast("bigint").alias("n"),
    )


def metric_correlations(matrix: DataFrame, target: str = "points") -> DataFrame:
    """Correlation of each metric with the target per scope, stored form."""
    return matrix.where((F.col("metric_b") == target) & (F.col("metric_a") != target)).select(
        *SCOPE,
        F.col("metric_a").alias("metric_name"),
        F.lit(target).alias("correlation_with"),
        F.round("r", 4).cast("decimal(6,4)").alias("correlation_value"),
        F.col("n").cast("int").alias("sample_size"),
    )


def rank_correlations(matrix: DataFrame, target: str = "points") -> DataFrame:
    """Metrics ranked by signed correlation with the target, with a strong flag."""
    rows = matrix.where((F.col("metric_b") == target) & (F.col("metric_a") != target))
    w = Window.partitionBy(*SCOPE).orderBy(F.desc_nulls_last("r"), F.asc("metric_a"))
    return rows.select(
        *SCOPE,
        F.col("metric_a").alias("metric"),
        "r",
        "n",
        F.row_number().over(w).alias("rank"),
        F.when(F.col("r") > 0, "positive").when(F.col("r") < 0, "negative").otherwise("none").alias("direction"),
        F.coalesce(F.abs("r") >= 0.5, F.lit(False)).alias("strong"),
    )


def pooled_metric_correlations(profile: DataFrame, target: str = "points") -> DataFrame:
    """Correlation with the target over all team seasons of all scopes pooled."""
    metrics = [m for m in PROFILE_METRICS if m != target]
    m = pair_moments(profile.withColumn("_all", F.lit(0)), ["_all"], [(a, target) for a in metrics])
    return m.select(F.col("metric_a").alias("metric"), "r", F.col("n").cast("bigint").alias("n"))

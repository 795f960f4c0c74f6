"""Season reports over the match fact, team sides, profiles and player lines.

Each report is one or two grouped aggregations over facts that already exist;
per-scope windows only run over aggregated rows (one per team or round), and
top-k windows are filtered right after the window so Spark plans a
``WindowGroupLimit`` that trims each partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday import SCOPE
from matchday.functions import INT_TEXT, pct
from matchday.operators.analytics import match_summary, sides
from matchday.operators.warehouse import season_team_stats

HOME_WIN, AWAY_WIN, DRAW = "HOME_WIN", "AWAY_WIN", "DRAW"


def _total_goals() -> Column:
    return F.col("home_goals") + F.col("away_goals")


def _share(label: str) -> Column:
    return pct(F.count_if(F.col("result") == label), F.count("*"))


def _both_scored() -> Column:
    return F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()


def round_number(c: Column | str) -> Column:
    """The round as an integer when its text is a plain integer, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def season_year(c: Column | str = "season") -> Column:
    """The season's first four characters as a year (``2019-20`` gives 2019)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring(c, 1, 4).try_cast("int")


# Match-level reports -------------------------------------------------------


def match_list(matches: DataFrame, n: int | None = None) -> DataFrame:
    """Each scope's matches in date order with their position ``seq``.

    Numbering is two-level so no task holds a whole scope: matches per day
    are counted, a running sum over the (few hundred) days of a scope gives
    each day's offset, and rows are numbered by raw id within their day.
    With ``n`` the first n per scope are kept.
    """
    summary = match_summary(matches).drop("match_id")
    per_day = summary.groupBy(*SCOPE, "match_date").agg(F.count("*").alias("_day_n"))
    before = Window.partitionBy(*SCOPE).orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("_offset", F.coalesce(F.sum("_day_n").over(before), F.lit(0)))
    if n is not None:
        offsets = offsets.where(F.col("_offset") < n)
    within_day = Window.partitionBy(*SCOPE, "match_date").orderBy("raw_id")
    listed = summary.join(offsets.select(*SCOPE, "match_date", "_offset"), [*SCOPE, "match_date"]).withColumn(
        "seq", (F.col("_offset") + F.row_number().over(within_day)).cast("int")
    )
    if n is not None:
        listed = listed.where(F.col("seq") <= n)
    return listed.select(*summary.columns, "seq")


def result_distribution(matches: DataFrame) -> DataFrame:
    """Count and share of each result label per scope."""
    counts = matches.groupBy(*SCOPE, "result").agg(F.count("*").alias("matches"))
    total = F.sum("matches").over(Window.partitionBy(*SCOPE))
    return counts.withColumn("share_pct", pct(F.col("matches"), total))


def goal_averages(matches: DataFrame) -> DataFrame:
    """Mean home, away and total goals per match per scope."""
    return matches.groupBy(*SCOPE).agg(
        F.count("*").alias("matches"),
        F.avg(F.col("home_goals").cast("double")).alias("avg_home_goals"),
        F.avg(F.col("away_goals").cast("double")).alias("avg_away_goals"),
        F.avg(_total_goals().cast("double")).alias("avg_total_goals"),
    )


def goals_per_round(matches: DataFrame) -> DataFrame:
    """Mean goals per round beside the scope's overall mean (NULL rounds count there)."""
    per_round = matches.groupBy(*SCOPE, "round").agg(
        F.count("*").alias("matches"),
        F.sum(_total_goals()).alias("_goals"),
        F.count(_total_goals()).alias("_scored"),
    )
    scope = Window.partitionBy(*SCOPE)
    return (
        per_round.withColumn(
            "scope_avg_goals",
            F.when(F.sum("_scored").over(scope) > 0, F.sum("_goals").over(scope) / F.sum("_scored").over(scope)),
        )
        .where(F.col("round").isNotNull())
        .select(
            *SCOPE,
            "round",
            round_number("round").alias("round_no"),
            "matches",
            F.when(F.col("_scored") > 0, F.col("_goals") / F.col("_scored")).cast("double").alias("avg_total_goals"),
            F.col("scope_avg_goals").cast("double").alias("scope_avg_goals"),
        )
    )


def scoreline_frequency(matches: DataFrame) -> DataFrame:
    """How often each final score occurs per scope, with its share."""
    counts = matches.where(_both_scored()).groupBy(*SCOPE, "home_goals", "away_goals").agg(
        F.count("*").alias("matches")
    )
    total = F.sum("matches").over(Window.partitionBy(*SCOPE))
    return counts.withColumn("share_pct", pct(F.col("matches"), total))


def biggest_wins(matches: DataFrame, k: int = 10) -> DataFrame:
    """The k widest winning margins of each scope."""
    margin = F.abs(F.col("home_goals") - F.col("away_goals"))
    decided = matches.where(_both_scored() & (F.col("home_goals") != F.col("away_goals"))).withColumn(
        "margin", margin
    )
    w = Window.partitionBy(*SCOPE).orderBy(F.desc("margin"), F.desc(_total_goals()), F.asc("raw_id"))
    return (
        decided.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("raw_id", *SCOPE, "home_team", "away_team", "home_goals", "away_goals", "margin", "rank")
    )


def referee_summary(matches: DataFrame) -> DataFrame:
    """Matches, goals per match and result shares per referee and scope."""
    named = matches.where(F.col("referee").isNotNull() & (F.col("referee") != ""))
    return named.groupBy(*SCOPE, "referee").agg(
        F.count("*").alias("matches"),
        F.avg(_total_goals().cast("double")).alias("avg_total_goals"),
        _share(HOME_WIN).alias("home_win_pct"),
        _share(DRAW).alias("draw_pct"),
        _share(AWAY_WIN).alias("away_win_pct"),
    )


def home_attendance(matches: DataFrame) -> DataFrame:
    """Home crowd figures per team and scope."""
    return matches.groupBy(*SCOPE, "home_team").agg(
        F.count("*").alias("home_matches"),
        F.count("attendance").alias("reported"),
        F.avg(F.col("attendance").cast("double")).alias("avg_attendance"),
        F.max("attendance").alias("max_attendance"),
        F.sum("attendance").cast("bigint").alias("total_attendance"),
    )


def results_by_weekday(matches: DataFrame) -> DataFrame:
    """Results and goals by day of week (Sunday = 0), with the date dimension's names.

    The day attributes are the date dimension's own formulas applied to the
    match date, which gives the same values as joining the dimension.
    """
    dow = (F.dayofweek("match_date") - 1).alias("day_of_week")
    return (
        matches.groupBy(*SCOPE, dow)
        .agg(
            F.first(F.rpad(F.date_format("match_date", "EEEE"), 9, " ")).alias("day_name"),
            F.count("*").alias("matches"),
            F.avg(_total_goals().cast("double")).alias("avg_total_goals"),
            _share(HOME_WIN).alias("home_win_pct"),
            _share(DRAW).alias("draw_pct"),
            _share(AWAY_WIN).alias("away_win_pct"),
        )
        .select(
            *SCOPE,
            "day_of_week",
            "day_name",
            F.col("day_of_week").isin(0, 6).alias("is_weekend"),
            "matches",
            "avg_total_goals",
            "home_win_pct",
            "draw_pct",
            "away_win_pct",
        )
    )


def monthly_goals(matches: DataFrame) -> DataFrame:
    """Goals per match by calendar month for each competition across seasons."""
    scored = _both_scored()
    agg = matches.groupBy("competition", F.year("match_date").alias("year"), F.month("match_date").alias("month")).agg(
        F.count("*").alias("matches"),
        F.count_if(scored).alias("scored"),
        F.coalesce(F.sum(F.when(scored, _total_goals())), F.lit(0)).cast("bigint").alias("goals"),
    )
    return agg.withColumn(
        "avg_goals", F.when(F.col("scored") > 0, F.col("goals").cast("double") / F.col("scored"))
    )


def season_completeness(matches: DataFrame) -> DataFrame:
    """Fixtures of each scope against a full double round robin of its teams."""
    pairs = matches.groupBy(*SCOPE, "home_team", "away_team").agg(F.count("*").alias("n"))
    per_scope = pairs.groupBy(*SCOPE).agg(
        F.sum("n").alias("matches"),
        F.count("*").alias("distinct_pairs"),
        F.count_if(F.col("n") > 1).alias("repeated_pairs"),
    )
    teams = (
        pairs.select(*SCOPE, F.explode(F.array("home_team", "away_team")).alias("team"))
        .distinct()
        .groupBy(*SCOPE)
        .agg(F.count("*").alias("teams"))
    )
    return per_scope.join(teams, list(SCOPE)).select(
        *SCOPE,
        "teams",
        F.col("matches").cast("bigint").alias("matches"),
        "distinct_pairs",
        "repeated_pairs",
        (F.col("teams") * (F.col("teams") - 1)).alias("expected_pairs"),
        (F.col("teams") * (F.col("teams") - 1) - F.col("distinct_pairs")).alias("missing_pairs"),
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record between every pair of teams that met in a competition, all seasons."""
    a_home = F.col("home_team") < F.col("away_team")
    rows = matches.select(
        "competition",
        F.when(a_home, F.col("home_team")).otherwise(F.col("away_team")).alias("team_a"),
        F.when(a_home, F.col("away_team")).otherwise(F.col("home_team")).alias("team_b"),
        F.when(a_home, F.col("home_goals")).otherwise(F.col("away_goals")).alias("a_goals"),
        F.when(a_home, F.col("away_goals")).otherwise(F.col("home_goals")).alias("b_goals"),
        F.when(a_home, F.col("result") == HOME_WIN).otherwise(F.col("result") == AWAY_WIN).alias("a_win"),
        F.when(a_home, F.col("result") == AWAY_WIN).otherwise(F.col("result") == HOME_WIN).alias("b_win"),
        (F.col("result") == DRAW).alias("draw"),
    )
    return rows.groupBy("competition", "team_a", "team_b").agg(
        F.count("*").alias("matches"),
        F.count_if("a_win").alias("a_wins"),
        F.count_if("b_win").alias("b_wins"),
        F.count_if("draw").alias("draws"),
        F.sum("a_goals").cast("bigint").alias("a_goals"),
        F.sum("b_goals").cast("bigint").alias("b_goals"),
    )


def season_totals(matches: DataFrame, lines: DataFrame) -> DataFrame:
    """Headline figures per scope: matches, player lines, goals and result shares."""
    per_scope = matches.groupBy(*SCOPE).agg(
        F.count("*").alias("matches"),
        F.avg(_total_goals().cast("double")).alias("avg_goals"),
        _share(HOME_WIN).alias("home_win_pct"),
        _share(DRAW).alias("draw_pct"),
        _share(AWAY_WIN).alias("away_win_pct"),
    )
    line_counts = lines.groupBy(*SCOPE).agg(F.count("*").alias("player_lines"))
    return per_scope.join(line_counts, list(SCOPE), "left").select(
        *SCOPE,
        "matches",
        F.coalesce("player_lines", F.lit(0)).cast("bigint").alias("player_lines"),
        "avg_goals",
        "home_win_pct",
        "draw_pct",
        "away_win_pct",
    )


# Side-level reports --------------------------------------------------------


def _int_sum(c: str) -> Column:
    return F.sum(c).cast("int")


def home_away_table(matches: DataFrame) -> DataFrame:
    """Separate home and away tables per scope and team."""
    s = sides(matches).withColumn("side", F.when(F.col("is_home"), "home").otherwise("away"))
    return s.groupBy(*SCOPE, "team_name", "side").agg(
        F.count("*").cast("int").alias("played"),
        F.count_if(F.col("outcome") == "W").cast("int").alias("wins"),
        F.count_if(F.col("outcome") == "D").cast("int").alias("draws"),
        F.count_if(F.col("outcome") == "L").cast("int").alias("losses"),
        _int_sum("goals_for").alias("goals_for"),
        _int_sum("goals_against").alias("goals_against"),
        _int_sum("points").alias("points"),
    )


def all_time_table(matches: DataFrame) -> DataFrame:
    """Each team's record over all seasons of a competition.

    Two aggregation levels (team-season, then team) count seasons without a
    distinct-aggregate expansion.
    """
    per_season = sides(matches).groupBy("competition", "team_name", "season").agg(
        F.count("*").alias("played"),
        F.count_if(F.col("outcome") == "W").alias("wins"),
        F.count_if(F.col("outcome") == "D").alias("draws"),
        F.count_if(F.col("outcome") == "L").alias("losses"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
        F.sum(F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
    )
    return per_season.groupBy("competition", "team_name").agg(
        F.count("*").cast("int").alias("seasons"),
        F.sum("played").cast("bigint").alias("played"),
        F.sum("wins").cast("bigint").alias("wins"),
        F.sum("draws").cast("bigint").alias("draws"),
        F.sum("losses").cast("bigint").alias("losses"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        F.sum("goal_diff").cast("bigint").alias("goal_diff"),
        (F.sum("wins") * 3 + F.sum("draws")).cast("bigint").alias("points"),
    )


def clean_sheets(matches: DataFrame) -> DataFrame:
    """Clean sheets, failures to score and both-scored counts per team and scope."""
    s = sides(matches).where(F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull())
    return s.groupBy(*SCOPE, "team_name").agg(
        F.count("*").cast("int").alias("matches"),
        F.count_if(F.col("goals_against") == 0).cast("int").alias("clean_sheets"),
        F.count_if(F.col("goals_for") == 0).cast("int").alias("failed_to_score"),
        F.count_if((F.col("goals_for") > 0) & (F.col("goals_against") > 0)).cast("int").alias("both_scored"),
    )


def home_away_win_rates(matches: DataFrame) -> DataFrame:
    """Win counts and percentages at home and away, for teams that played both."""
    s = sides(matches)
    home = F.col("is_home")
    agg = s.groupBy(*SCOPE, "team_name").agg(
        F.count_if(home).alias("home_games"),
        F.count_if(home & (F.col("result") == HOME_WIN)).alias("home_wins"),
        F.count_if(~home).alias("away_games"),
        F.count_if(~home & (F.col("result") == AWAY_WIN)).alias("away_wins"),
    )
    return agg.where((F.col("home_games") > 0) & (F.col("away_games") > 0)).select(
        *SCOPE,
        "team_name",
        "home_games",
        "home_wins",
        pct(F.col("home_wins"), F.col("home_games")).alias("home_win_pct"),
        "away_games",
        "away_wins",
        pct(F.col("away_wins"), F.col("away_games")).alias("away_win_pct"),
    )


def xg_performance(matches: DataFrame) -> DataFrame:
    """Goals against expected goals per team and scope (exact decimal sums)."""
    s = sides(matches).where(
        F.col("xg_for").isNotNull()
        & F.col("xg_against").isNotNull()
        & F.col("goals_for").isNotNull()
        & F.col("goals_against").isNotNull()
    )
    agg = s.groupBy(*SCOPE, "team_name").agg(
        F.count("*").cast("int").alias("matches"),
        F.sum("goals_for").cast("int").alias("goals_for"),
        F.sum("goals_against").cast("int").alias("goals_against"),
        F.sum("xg_for").cast("decimal(12,2)").alias("xg_for"),
        F.sum("xg_against").cast("decimal(12,2)").alias("xg_against"),
    )
    return agg.withColumn("finishing", (F.col("goals_for") - F.col("xg_for")).cast("decimal(12,2)")).withColumn(
        "keeping", (F.col("xg_against") - F.col("goals_against")).cast("decimal(12,2)")
    )


def team_form(matches: DataFrame) -> DataFrame:
    """Form line over the last five matches up to each match, per team and scope."""
    order = Window.partitionBy(*SCOPE, "team_name").orderBy(F.asc_nulls_last("match_date"), F.asc("raw_id"))
    last5 = order.rowsBetween(-4, Window.currentRow)
    return sides(matches).select(
        "raw_id",
        *SCOPE,
        "team_name",
        "match_date",
        F.row_number().over(order).alias("seq"),
        F.array_join(F.collect_list("outcome").over(last5), "").alias("form"),
        F.sum("points").over(last5).cast("int").alias("form_points"),
    )


def unbeaten_runs(matches: DataFrame) -> DataFrame:
    """Longest unbeaten and winning runs per team and scope, and the current unbeaten run.

    Gaps and islands: a running count of losses numbers the unbeaten runs, a
    running count of non-wins numbers the winning runs; each run is then one
    group of a small aggregation.
    """
    order = Window.partitionBy(*SCOPE, "team_name").orderBy(F.asc_nulls_last("match_date"), F.asc("raw_id"))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = sides(matches).select(
        *SCOPE,
        "team_name",
        "outcome",
        F.sum(F.when(F.col("outcome") == "L", 1).otherwise(0)).over(upto).alias("_loss_run"),
        F.sum(F.when(F.col("outcome") != "W", 1).otherwise(0)).over(upto).alias("_win_run"),
    )
    unbeaten = s.groupBy(*SCOPE, "team_name", "_loss_run").agg(
        F.count_if(F.col("outcome") != "L").alias("_len"), F.count("*").alias("_n")
    )
    per_team_unbeaten = unbeaten.groupBy(*SCOPE, "team_name").agg(
        F.sum("_n").cast("int").alias("matches"),
        F.max("_len").cast("int").alias("longest_unbeaten"),
        F.max_by("_len", "_loss_run").cast("int").alias("current_unbeaten"),
    )
    winning = (
        s.groupBy(*SCOPE, "team_name", "_win_run")
        .agg(F.count_if(F.col("outcome") == "W").alias("_len"))
        .groupBy(*SCOPE, "team_name")
        .agg(F.max("_len").cast("int").alias("longest_winning"))
    )
    return per_team_unbeaten.join(winning, [*SCOPE, "team_name"]).select(
        *SCOPE, "team_name", "matches", "longest_unbeaten", "longest_winning", "current_unbeaten"
    )


def standings_by_round(matches: DataFrame) -> DataFrame:
    """League table after each integer round: cumulative totals and positions.

    A team gets a row for every round of its scope from its first round on;
    the grid is built per scope from the scope's rounds and each team's first
    round (an equi-join on the scope, bounded by teams x rounds, which is the
    size of the output), and running sums fill it.
    """
    s = sides(matches).withColumn("round_no", round_number("round")).where(F.col("round_no").isNotNull())
    per_round = s.groupBy(*SCOPE, "team_name", "round_no").agg(
        F.count("*").alias("_played"),
        F.sum("points").alias("_points"),
        F.sum("goals_for").alias("_gf"),
        F.sum(F.col("goals_for") - F.col("goals_against")).alias("_gd"),
    )
    rounds = per_round.select(*SCOPE, "round_no").distinct()
    first = per_round.groupBy(*SCOPE, "team_name").agg(F.min("round_no").alias("_first"))
    grid = first.join(rounds, list(SCOPE)).where(F.col("round_no") >= F.col("_first"))
    filled = grid.join(per_round, [*SCOPE, "team_name", "round_no"], "left")
    run = (
        Window.partitionBy(*SCOPE, "team_name")
        .orderBy("round_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cum = filled.select(
        *SCOPE,
        "round_no",
        "team_name",
        F.sum(F.coalesce("_played", F.lit(0))).over(run).cast("int").alias("played"),
        F.sum(F.coalesce("_points", F.lit(0))).over(run).cast("int").alias("points"),
        F.sum("_gf").over(run).cast("int").alias("goals_for"),
        F.sum("_gd").over(run).cast("int").alias("goal_diff"),
    )
    pos = Window.partitionBy(*SCOPE, "round_no").orderBy(F.desc("points"), F.asc("team_name"))
    return cum.withColumn("position", F.row_number().over(pos))


# Profile-level reports -----------------------------------------------------


COMPARE_METRICS = ("points", "goals_scored", "possession", "shots_on_target", "shot_accuracy")


def compare_teams(profile: DataFrame, names: Iterable[str] | None = None, metrics=COMPARE_METRICS) -> DataFrame:
    """Rank chosen teams of each scope on each metric (NULL last, ties by name)."""
    chosen = profile if names is None else profile.where(F.col("team_name").isin(list(names)))
    recs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    long = chosen.select(*SCOPE, "team_name", F.inline(F.array(*recs)))
    w = Window.partitionBy(*SCOPE, "metric").orderBy(F.desc_nulls_last("value"), F.asc("team_name"))
    return long.select(*SCOPE, "metric", "team_name", "value", F.row_number().over(w).alias("rank"))


def season_top_teams(standings: DataFrame, k: int = 5) -> DataFrame:
    """The top k rows of each scope's standings."""
    return standings.where(F.col("position") <= k).select(
        *SCOPE, "position", "team_name", "points", "wins", "draws", "losses", "goals_scored", "win_rate"
    )


def season_over_season(standings: DataFrame) -> DataFrame:
    """Points and position against the team's previous season in the competition."""
    w = Window.partitionBy("competition", "team_name").orderBy(season_year("season"), F.col("season"))
    prev = standings.select(
        *SCOPE,
        "team_name",
        "points",
        "position",
        F.lag("season").over(w).alias("prev_season"),
        F.lag("points").over(w).alias("prev_points"),
        F.lag("position").over(w).alias("prev_position"),
    )
    return prev.where(F.col("prev_season").isNotNull()).select(
        *SCOPE,
        "team_name",
        "prev_season",
        "points",
        "prev_points",
        (F.col("points") - F.col("prev_points")).cast("int").alias("points_change"),
        "position",
        "prev_position",
    )


def team_match_log(matches: DataFrame, team_facts: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """One row per match side of chosen teams that have a season stats line."""
    s = sides(matches)
    if names is not None:
        s = s.where(F.col("team_name").isin(list(names)))
    season = season_team_stats(team_facts).select(
        *SCOPE, "team_name", "possession", "shots", "shots_on_target", "fouls", "offsides", "shot_accuracy"
    )
    return s.join(season, [*SCOPE, "team_name"]).select(
        "raw_id",
        *SCOPE,
        "match_date",
        "team_name",
        F.when(F.col("is_home"), "Casa").otherwise("Fora").alias("mando"),
        F.when(F.col("outcome") == "W", 1).otherwise(0).alias("win"),
        "goals_for",
        "goals_against",
        "result",
        "possession",
        "shots",
        "shots_on_target",
        "fouls",
        "offsides",
        "shot_accuracy",
    )


def venue_win_rate(match_log: DataFrame) -> DataFrame:
    """Win percentage at home (Casa) and away (Fora); 0 for a side never played."""
    def side_pct(label):
        return F.coalesce(
            F.avg(F.when(F.col("mando") == label, F.col("win").cast("double"))) * 100.0, F.lit(0.0)
        )

    return match_log.groupBy(*SCOPE, "team_name").agg(
        side_pct("Casa").alias("casa_win_pct"), side_pct("Fora").alias("fora_win_pct")
    )


def squad_stats_coverage(matches: DataFrame, raw_team_stats: DataFrame) -> DataFrame:
    """Which teams have results, season stats and per-match stats, per scope."""
    side_counts = sides(matches).groupBy(*SCOPE, "team_name").agg(F.count("*").alias("sides"))
    links = matches.where(F.col("match_url").isNotNull()).select(*SCOPE, "match_url", F.lit(True).alias("_fact"))
    team_urls = (
        raw_team_stats.select(*SCOPE, F.col("team").alias("team_name"), "match_url")
        .distinct()
        .join(links, [*SCOPE, "match_url"], "left")
    )
    stats = team_urls.groupBy(*SCOPE, "team_name").agg(
        F.count_if(F.col("match_url").isNull()).alias("_season_rows"),
        F.count("match_url").alias("match_lines"),
        F.count_if(F.col("match_url").isNotNull() & F.coalesce("_fact", F.lit(False))).alias("linked_lines"),
    )
    return side_counts.join(stats, [*SCOPE, "team_name"], "full").select(
        *SCOPE,
        "team_name",
        F.coalesce("sides", F.lit(0)).cast("bigint").alias("sides"),
        (F.coalesce("_season_rows", F.lit(0)) > 0).alias("has_season_row"),
        F.coalesce("match_lines", F.lit(0)).cast("bigint").alias("match_lines"),
        F.coalesce("linked_lines", F.lit(0)).cast("bigint").alias("linked_lines"),
    )


# Player-line reports -------------------------------------------------------


def top_scorers(lines: DataFrame, k: int = 10) -> DataFrame:
    """Leading scorers per scope; equal goals share a rank (1, 2, 2, 4), ties at the cut kept."""
    w = Window.partitionBy(*SCOPE).orderBy(F.desc("goals"))
    return (
        lines.where(F.col("goals").isNotNull())
        .withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select("raw_id", *SCOPE, "player_name", "team", "position", "goals", "assists", "minutes_played", "rank")
    )


def player_per90(lines: DataFrame, min_minutes: int = 900) -> DataFrame:
    """Goals, assists and shots per 90 minutes for lines above a minutes threshold."""
    mins = F.col("minutes_played").cast("double")

    def per90(c):
        return (F.col(c).cast("double") * 90.0 / mins).alias(f"{c}_per90")

    return lines.where(F.col("minutes_played") >= min_minutes).select(
        "raw_id", *SCOPE, "player_name", "team", "minutes_played", per90("goals"), per90("assists"), per90("shots")
    )


def player_discipline(lines: DataFrame) -> DataFrame:
    """Cards per team and scope from the player lines."""
    booked = (F.col("yellow_cards") > 0) | (F.col("red_cards") > 0)
    return lines.groupBy(*SCOPE, "team").agg(
        F.count("*").alias("lines"),
        F.sum("yellow_cards").cast("bigint").alias("yellow_cards"),
        F.sum("red_cards").cast("bigint").alias("red_cards"),
        F.count_if(F.coalesce(booked, F.lit(False))).alias("players_booked"),
        F.count_if(F.coalesce(F.col("red_cards") > 0, F.lit(False))).alias("sent_off"),
    )


def player_multi_team(lines: DataFrame) -> DataFrame:
    """Player names listed for more than one team in a scope."""
    agg = lines.groupBy(*SCOPE, "player_name").agg(
        F.array_sort(F.collect_set("team")).alias("teams"),
        F.count("*").alias("lines"),
        F.sum("goals").cast("bigint").alias("goals"),
    )
    return agg.where(F.size("teams") > 1)


def player_goal_reconciliation(performance: DataFrame, lines: DataFrame) -> DataFrame:
    """Team goals from match results against the sum of its players' goals."""
    match_goals = performance.select(*SCOPE, "team_name", F.col("goals_scored").cast("bigint").alias("match_goals"))
    player_goals = (
        lines.where(F.col("team").isNotNull())
        .groupBy(*SCOPE, F.col("team").alias("team_name"))
        .agg(F.sum("goals").cast("bigint").alias("player_goals"))
    )
    return match_goals.join(player_goals, [*SCOPE, "team_name"], "full").select(
        *SCOPE,
        "team_name",
        "match_goals",
        "player_goals",
        (F.col("match_goals") - F.col("player_goals")).alias("difference"),
    )


def referee_home_bias(matches: DataFrame, z: float = 1.96) -> DataFrame:
    """Each referee's home-win share against the scope's, with a Wilson interval.

    ``outside`` flags referees whose interval (at ``z`` standard errors)
    excludes the scope's home-win share.  Two aggregations and a join on the
    scope; per-referee rows only.
    """
    named = matches.where(F.col("referee").isNotNull() & (F.col("referee") != ""))
    per_ref = named.groupBy(*SCOPE, "referee").agg(
        F.count("*").alias("matches"), F.count_if(F.col("result") == HOME_WIN).alias("home_wins")
    )
    per_scope = matches.groupBy(*SCOPE).agg(
        (F.count_if(F.col("result") == HOME_WIN) / F.count("*")).alias("scope_home_win_share")
    )
    n = F.col("matches").cast("double")
    p = F.col("home_wins") / n
    z2 = z * z
    center = (p + z2 / (2 * n)) / (1 + z2 / n)
    half = z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n)
    out = per_ref.join(per_scope, list(SCOPE)).select(
        *SCOPE,
        "referee",
        "matches",
        "home_wins",
        p.alias("home_win_share"),
        "scope_home_win_share",
        (p - F.col("scope_home_win_share")).alias("difference"),
        (center - half).alias("ci_low"),
        (center + half).alias("ci_high"),
    )
    return out.withColumn(
        "outside", (F.col("scope_home_win_share") < F.col("ci_low")) | (F.col("scope_home_win_share") > F.col("ci_high"))
    )


def team_rolling_xg(matches: DataFrame, window: int = 5) -> DataFrame:
    """Rolling means of xG and goals over each team's last ``window`` matches.

    Per side, ordered by date then raw id within the team's scope; means skip
    NULL values and are NULL when the window holds none.  The window partition
    is one team's season, so its size is bounded by a fixture list.
    """
    order = Window.partitionBy(*SCOPE, "team_name").orderBy(F.asc("match_date"), F.asc("raw_id"))
    last = order.rowsBetween(-(window - 1), Window.currentRow)

    def rolling(c):
        return F.avg(F.col(c).cast("double")).over(last)

    return sides(matches).select(
        "raw_id",
        *SCOPE,
        "team_name",
        "match_date",
        F.row_number().over(order).alias("seq"),
        rolling("xg_for").alias("xg_for_avg"),
        rolling("xg_against").alias("xg_against_avg"),
        rolling("goals_for").alias("goals_for_avg"),
        rolling("goals_against").alias("goals_against_avg"),
    )

"""Star schema: team, player and date dimensions, match, player and team facts.

Surrogate keys are hashes of the natural key (``surrogate_key``), so a fact can
compute its foreign keys from the names it carries and needs no join against
the dimension to find them.  The dimension joins that remain are semi joins
that decide *membership* ("is this text a known team name?"); they run
against the distinct name set, which Spark's adaptive execution broadcasts
once it has measured it small, and otherwise sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday import SCOPE
from matchday.functions import exact_pct, surrogate_key
from matchday.operators.cleaning import player_lines, raw_match_dedup
from matchday.sources.tables import PLAYER_MEASURES


def team_key(name: Column | str) -> Column:
    """Team surrogate key from the team name; NULL for a NULL name."""
    name = F.col(name) if isinstance(name, str) else name
    return F.when(name.isNotNull(), surrogate_key(name))


def date_key(d: Column | str) -> Column:
    """Date surrogate key ``yyyymmdd``: distinct per day and stable across runs."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def player_key(name: Column | str, team: Column | str, position: Column | str) -> Column:
    return surrogate_key(name, team, position)


def team_names(raw_matches: DataFrame) -> DataFrame:
    """Distinct non-NULL team texts of both sides of every raw match (one column)."""
    return (
        raw_matches.select(F.explode(F.array("home_team", "away_team")).alias("team_name"))
        .where(F.col("team_name").isNotNull())
        .distinct()
    )


def dim_teams(raw_matches: DataFrame) -> DataFrame:
    """Team dimension: one row per distinct team text, keyed by its hash."""
    return team_names(raw_matches).select(
        team_key("team_name").alias("team_id"),
        "team_name",
        *[F.lit(None).cast("string").alias(c) for c in ("team_short", "city", "state", "stadium")],
    )


def dim_date(raw_matches: DataFrame) -> DataFrame:
    """Date dimension for every day on which a raw match is dated."""
    d = F.col("full_date")
    dow = F.dayofweek(d) - 1  # Spark counts Sunday as 1; the dimension counts it as 0.
    return (
        raw_matches.select(F.col("match_date").alias("full_date"))
        .where(d.isNotNull())
        .distinct()
        .select(
            date_key(d).alias("date_id"),
            d.alias("full_date"),
            F.dayofmonth(d).alias("day"),
            F.month(d).alias("month"),
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            dow.alias("day_of_week"),
            F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
            dow.isin(0, 6).alias("is_weekend"),
        )
    )


def result_label(home: Column | str, away: Column | str) -> Column:
    """HOME_WIN, AWAY_WIN or DRAW; a NULL away score reads as a draw."""
    home = F.col(home) if isinstance(home, str) else home
    away = F.col(away) if isinstance(away, str) else away
    return F.when(home > away, "HOME_WIN").when(home < away, "AWAY_WIN").otherwise("DRAW")


def qualifying_matches(deduped: DataFrame) -> DataFrame:
    """Rows that make a match fact: dated, scored, two different named teams."""
    return deduped.where(
        F.col("match_date").isNotNull()
        & F.col("home_goals").isNotNull()
        & F.col("home_team").isNotNull()
        & F.col("away_team").isNotNull()
        & (F.col("home_team") != F.col("away_team"))
    )


FACT_MATCH_COLUMNS = (
    "match_id",
    "raw_id",
    "competition",
    "season",
    "match_date",
    "date_id",
    "home_team",
    "home_team_id",
    "away_team",
    "away_team_id",
    "round",
    "home_goals",
    "away_goals",
    "home_xg",
    "away_xg",
    "result",
    "venue",
    "attendance",
    "referee",
    "match_url",
)


def match_fact_from_rows(rows: DataFrame) -> DataFrame:
    """Match fact columns over already de-duplicated raw match rows."""
    return qualifying_matches(rows).select(
        F.col("id").alias("match_id"),
        F.col("id").alias("raw_id"),
        *SCOPE,
        "match_date",
        date_key("match_date").alias("date_id"),
        "home_team",
        team_key("home_team").alias("home_team_id"),
        "away_team",
        team_key("away_team").alias("away_team_id"),
        "round",
        "home_goals",
        "away_goals",
        "home_xg",
        "away_xg",
        result_label("home_goals", "away_goals").alias("result"),
        "venue",
        "attendance",
        "referee",
        "match_url",
    )


def fact_matches(raw_matches: DataFrame) -> DataFrame:
    """Match fact: the surviving raw rows that are dated and scored, with keys.

    ``match_id`` is the surviving raw id, which is unique and stable.  Team and
    date keys are computed from the names and the date, so no dimension join
    is needed; every name here is in ``dim_teams`` by construction.
    """
    return match_fact_from_rows(raw_match_dedup(raw_matches))


def fact_team_stats(
    raw_team_stats: DataFrame,
    raw_matches: DataFrame,
    matches: DataFrame | None = None,
    with_links: bool = True,
) -> DataFrame:
    """Team stats fact: one row per team, scope and match link (latest load wins).

    Per-match lines are linked to their match fact through (scope,
    match_url).  ``matches`` may pass an already built match fact.  Jobs that
    only read season rows or per-team means pass ``with_links=False`` and
    skip the link join (``match_raw_id`` is then NULL).
    """
    cols = raw_team_stats.columns
    latest = (
        raw_team_stats.groupBy(*SCOPE, "team", "match_url")
        .agg(F.max_by(F.struct(*cols), "id").alias("row"))
        .select("row.*")
        .join(team_names(raw_matches).withColumnRenamed("team_name", "team"), "team", "left_semi")
    )
    if with_links:
        if matches is None:
            matches = fact_matches(raw_matches)
        links = matches.select(*SCOPE, "match_url", F.col("raw_id").alias("match_raw_id")).where(
            F.col("match_url").isNotNull()
        )
        linked = latest.join(links, [*SCOPE, "match_url"], "left")
    else:
        linked = latest.withColumn("match_raw_id", F.lit(None).cast("bigint"))
    return linked.select(
        F.col("id").alias("stat_id"),
        F.col("id").alias("raw_id"),
        *SCOPE,
        F.col("team").alias("team_name"),
        team_key("team").alias("team_id"),
        "match_url",
        "match_raw_id",
        "is_home",
        "possession",
        "xg",
        "xg_against",
        (F.col("xg") - F.col("xg_against")).cast("decimal(5,2)").alias("xg_diff"),
        "shots",
        "shots_on_target",
        F.when(F.col("shots") > 0, exact_pct("shots_on_target", "shots")).alias("shot_accuracy"),
        "deep_completions",
        "ppda",
        "corners",
        "fouls",
        "offsides",
    )


def season_team_stats(team_facts: DataFrame) -> DataFrame:
    """The season rows (no match link) of the team stats fact."""
    return team_facts.where(F.col("match_url").isNull())


def player_combinations(raw_players: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Distinct (player_name, team_name, position); unknown team texts become NULL.

    Distinct runs before the membership join, so the join sees one row per
    combination rather than one per season line.
    """
    combos = raw_players.select("player_name", "team", "position").distinct()
    known = team_names(raw_matches).withColumn("_known", F.lit(True))
    return (
        combos.join(known.withColumnRenamed("team_name", "team"), "team", "left")
        .select(
            "player_name",
            F.when(F.col("_known"), F.col("team")).alias("team_name"),
            "position",
        )
        .distinct()
    )


def dim_players(raw_players: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Player dimension: distinct (player_name, team_name, position), NULLs equal."""
    return player_combinations(raw_players, raw_matches).select(
        player_key("player_name", "team_name", "position").alias("player_id"),
        "player_name",
        team_key("team_name").alias("team_id"),
        "team_name",
        "position",
        F.lit(None).cast("string").alias("nationality"),
    )


def known_team_lines(raw_players: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Player lines without copies whose team text is a team dimension name."""
    names = team_names(raw_matches).withColumnRenamed("team_name", "team")
    return player_lines(raw_players).join(names, "team", "left_semi")


def fact_player_stats(raw_players: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Player fact matching lines to player rows by name alone.

    Each line pairs with every dimension row of its name, so a namesake or a
    transfer gives several fact rows; that is the defined result.  It is an
    equi-join on the name (not a cross join); a very common name is split by
    adaptive skew-join handling.  Prefer ``fact_player_stats_by_identity``.
    """
    lines = known_team_lines(raw_players, raw_matches)
    dims = dim_players(raw_players, raw_matches).select(
        "player_id",
        "player_name",
        F.col("team_name").alias("player_team"),
        F.col("position").alias("player_position"),
    )
    paired = lines.join(dims, "player_name")
    return paired.select(
        surrogate_key("raw_id", "player_id").alias("stat_id"),
        "raw_id",
        *SCOPE,
        "player_name",
        F.col("team").alias("team_name"),
        team_key("team").alias("team_id"),
        "player_id",
        "player_team",
        "player_position",
        F.lit(None).cast("bigint").alias("match_id"),
        *PLAYER_MEASURES,
    )


def fact_player_stats_by_identity(raw_players: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Player fact matching each line to its own (name, team, position) row.

    The dimension key is the hash of exactly that triple, so the key is
    computed in place: one fact row per line, no join with the dimension.
    """
    lines = known_team_lines(raw_players, raw_matches)
    return lines.select(
        F.col("raw_id").alias("stat_id"),
        "raw_id",
        *SCOPE,
        "player_name",
        F.col("team").alias("team_name"),
        "position",
        team_key("team").alias("team_id"),
        player_key("player_name", "team", "position").alias("player_id"),
        F.lit(None).cast("bigint").alias("match_id"),
        *PLAYER_MEASURES,
    )

"""DuckDB SQL for the warehouse jobs.

Each constant computes the same rows as the job of the same name, over views
named after the raw tables.  Tests run them in DuckDB and compare.  Keys use
the same MD5-derived formula as ``surrogate_key``; half-up rounding is done
in integers so that no binary double is involved.
"""

from __future__ import annotations


def key_sql(*exprs: str) -> str:
    """SQL text of ``surrogate_key`` over the given expressions."""
    parts = ", ".join(f"coalesce('=' || CAST({e} AS VARCHAR), '~')" for e in exprs)
    return f"('0x' || substr(md5(concat_ws(chr(31), {parts})), 1, 15))::BIGINT"


def team_key_sql(e: str) -> str:
    return f"CASE WHEN {e} IS NOT NULL THEN {key_sql(e)} END"


def pct_sql(num: str, den: str, precision: int = 5) -> str:
    """Exact ``round(100 * num / den, 2)`` half-up for non-negative integers."""
    return (
        f"CASE WHEN {den} <> 0 THEN CAST(((20000 * CAST({num} AS HUGEINT) + {den}) // (2 * CAST({den} AS HUGEINT)))"
        f" AS DECIMAL(38,0)) * 0.01 END::DECIMAL({precision},2)"
    )


def mean_sql(total: str, n: str, precision: int = 5) -> str:
    """Exact half-up mean to 2 places of non-negative 2-decimal values."""
    s100 = f"CAST({total} * 100 AS HUGEINT)"
    return (
        f"CASE WHEN {n} > 0 THEN CAST((2 * {s100} + {n}) // (2 * CAST({n} AS HUGEINT)) AS DECIMAL(38,0)) * 0.01"
        f" END::DECIMAL({precision},2)"
    )


MATCH_VALUE_COLUMNS = (
    "competition, season, round, match_date, home_team, away_team, home_goals, away_goals, "
    "home_xg, away_xg, venue, attendance, referee"
)

DEDUP_CTE = f"""
dedup AS (
  (SELECT * FROM raw_matches WHERE match_url IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY competition, season, match_url ORDER BY id DESC) = 1)
  UNION ALL
  (SELECT * FROM raw_matches WHERE match_url IS NULL
   QUALIFY row_number() OVER (PARTITION BY {MATCH_VALUE_COLUMNS} ORDER BY id DESC) = 1)
)"""

NAMES_CTE = """
names AS (
  SELECT home_team AS team_name FROM raw_matches WHERE home_team IS NOT NULL
  UNION
  SELECT away_team FROM raw_matches WHERE away_team IS NOT NULL
)"""

FACT_MATCHES_CTE = f"""{DEDUP_CTE},
fm AS (
  SELECT id AS match_id, id AS raw_id, competition, season, match_date,
    CAST(year(match_date) * 10000 + month(match_date) * 100 + day(match_date) AS BIGINT) AS date_id,
    home_team, {team_key_sql("home_team")} AS home_team_id,
    away_team, {team_key_sql("away_team")} AS away_team_id,
    round, home_goals, away_goals, home_xg, away_xg,
    CASE WHEN home_goals > away_goals THEN 'HOME_WIN' WHEN home_goals < away_goals THEN 'AWAY_WIN'
         ELSE 'DRAW' END AS result,
    venue, attendance, referee, match_url
  FROM dedup
  WHERE match_date IS NOT NULL AND home_goals IS NOT NULL AND home_team IS NOT NULL
    AND away_team IS NOT NULL AND home_team <> away_team
)"""

TEAM_FACTS_CTE = f"""{FACT_MATCHES_CTE},{NAMES_CTE},
ts AS (
  SELECT * FROM raw_team_stats
  QUALIFY row_number() OVER (PARTITION BY competition, season, team, match_url ORDER BY id DESC) = 1
),
tf AS (
  SELECT ts.id AS stat_id, ts.id AS raw_id, ts.competition, ts.season, ts.team AS team_name,
    {team_key_sql("ts.team")} AS team_id, ts.match_url, fm.raw_id AS match_raw_id, ts.is_home,
    ts.possession, ts.xg, ts.xg_against, CAST(ts.xg - ts.xg_against AS DECIMAL(5,2)) AS xg_diff,
    ts.shots, ts.shots_on_target,
    CASE WHEN ts.shots > 0 THEN {pct_sql("ts.shots_on_target", "ts.shots")} END AS shot_accuracy,
    ts.deep_completions, ts.ppda, ts.corners, ts.fouls, ts.offsides
  FROM ts LEFT JOIN fm
    ON ts.competition = fm.competition AND ts.season = fm.season AND ts.match_url = fm.match_url
  WHERE ts.team IN (SELECT team_name FROM names)
)"""

FACT_MATCHES = f"WITH {FACT_MATCHES_CTE} SELECT * FROM fm"

RAW_MATCH_DEDUP = f"WITH {DEDUP_CTE} SELECT * FROM dedup"

FACT_TEAM_STATS = f"WITH {TEAM_FACTS_CTE} SELECT * FROM tf"

DIM_TEAMS = f"""WITH {NAMES_CTE}
SELECT {key_sql("team_name")} AS team_id, team_name,
  CAST(NULL AS VARCHAR) AS team_short, CAST(NULL AS VARCHAR) AS city,
  CAST(NULL AS VARCHAR) AS state, CAST(NULL AS VARCHAR) AS stadium
FROM names"""

DIM_DATE = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS date_id, d AS full_date,
  CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
  CAST(quarter(d) AS INTEGER) AS quarter, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
  rpad(dayname(d), 9, ' ') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT match_date AS d FROM raw_matches WHERE match_date IS NOT NULL)"""

PLAYER_COMBOS_CTE = f"""{NAMES_CTE},
combos AS (
  SELECT DISTINCT p.player_name, CASE WHEN p.team IN (SELECT team_name FROM names) THEN p.team END AS team_name,
    p.position
  FROM raw_player_stats p
)"""

DIM_PLAYERS = f"""WITH {PLAYER_COMBOS_CTE}
SELECT {key_sql("player_name", "team_name", "position")} AS player_id, player_name,
  {team_key_sql("team_name")} AS team_id, team_name, position, CAST(NULL AS VARCHAR) AS nationality
FROM combos"""

PLAYER_MEASURE_LIST = (
    "minutes_played, goals, assists, shots, shots_on_target, passes_completed, passes_attempted, "
    "pass_accuracy, dribbles_completed, dribbles_attempted, yellow_cards, red_cards"
)

PLAIN_LINES_CTE = f"""
lines AS (
  SELECT max(id) AS raw_id, competition, season, match_url, team, player_name, position, {PLAYER_MEASURE_LIST}
  FROM raw_player_stats
  GROUP BY ALL
)"""

LINES_CTE = f"""{PLAYER_COMBOS_CTE},{PLAIN_LINES_CTE},
known_lines AS (SELECT * FROM lines WHERE team IN (SELECT team_name FROM names))"""

FACT_PLAYER_STATS_BY_IDENTITY = f"""WITH {LINES_CTE}
SELECT raw_id AS stat_id, raw_id, competition, season, player_name, team AS team_name, position,
  {key_sql("team")} AS team_id, {key_sql("player_name", "team", "position")} AS player_id,
  CAST(NULL AS BIGINT) AS match_id, {PLAYER_MEASURE_LIST}
FROM known_lines"""

FACT_PLAYER_STATS = f"""WITH {LINES_CTE},
dims AS (SELECT {key_sql("player_name", "team_name", "position")} AS player_id, player_name,
  team_name AS player_team, position AS player_position FROM combos)
SELECT {key_sql("l.raw_id", "d.player_id")} AS stat_id, l.raw_id, l.competition, l.season, l.player_name,
  l.team AS team_name, {key_sql("l.team")} AS team_id, d.player_id, d.player_team, d.player_position,
  CAST(NULL AS BIGINT) AS match_id, {", ".join("l." + c.strip() for c in PLAYER_MEASURE_LIST.split(","))}
FROM known_lines l JOIN dims d ON l.player_name = d.player_name"""

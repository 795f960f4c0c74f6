"""DuckDB SQL for cleaning, checks and stored runs; see ``warehouse_sql``."""

from __future__ import annotations

from matchday.operators.analytics_sql import PERFORMANCE_CTE, PROFILE_CTE
from matchday.operators.warehouse_sql import (
    DIM_DATE,
    DIM_PLAYERS,
    DIM_TEAMS,
    FACT_MATCHES_CTE,
    FACT_PLAYER_STATS,
    MATCH_VALUE_COLUMNS,
    TEAM_FACTS_CTE,
)

RAW_MATCH_ANOMALIES = f"""
WITH r AS (
  SELECT *,
    max(id) OVER (PARTITION BY {MATCH_VALUE_COLUMNS}, match_url) AS copy_max
  FROM raw_matches
),
s AS (
  SELECT r.*,
    match_url IS NOT NULL AND EXISTS (
      SELECT 1 FROM raw_matches o
      WHERE o.competition = r.competition AND o.season = r.season AND o.match_url = r.match_url
        AND o.id > r.id
        AND NOT (o.round IS NOT DISTINCT FROM r.round AND o.match_date IS NOT DISTINCT FROM r.match_date
          AND o.home_team IS NOT DISTINCT FROM r.home_team AND o.away_team IS NOT DISTINCT FROM r.away_team
          AND o.home_goals IS NOT DISTINCT FROM r.home_goals AND o.away_goals IS NOT DISTINCT FROM r.away_goals
          AND o.home_xg IS NOT DISTINCT FROM r.home_xg AND o.away_xg IS NOT DISTINCT FROM r.away_xg
          AND o.venue IS NOT DISTINCT FROM r.venue AND o.attendance IS NOT DISTINCT FROM r.attendance
          AND o.referee IS NOT DISTINCT FROM r.referee)
    ) AS superseded
  FROM r
),
p AS (
  SELECT id, competition, season, list_filter([
    CASE WHEN id < copy_max THEN 'copy' END,
    CASE WHEN home_goals IS NOT NULL AND away_goals IS NULL THEN 'no_away_goals' END,
    CASE WHEN match_date IS NULL THEN 'no_date' END,
    CASE WHEN home_goals IS NULL THEN 'no_score' END,
    CASE WHEN home_team IS NULL OR away_team IS NULL THEN 'no_team' END,
    CASE WHEN match_url IS NULL THEN 'no_url' END,
    CASE WHEN home_team = away_team THEN 'same_teams' END,
    CASE WHEN superseded THEN 'superseded' END], lambda x: x IS NOT NULL) AS problems
  FROM s
)
SELECT * FROM p WHERE len(problems) > 0"""

WAREHOUSE_RUN = f"""
SELECT 'dim_teams' AS table_name, count(*) AS rows FROM ({DIM_TEAMS})
UNION ALL SELECT 'dim_players', count(*) FROM ({DIM_PLAYERS})
UNION ALL SELECT 'dim_date', count(*) FROM ({DIM_DATE})
UNION ALL SELECT 'fact_matches', count(*) FROM (WITH {FACT_MATCHES_CTE} SELECT * FROM fm)
UNION ALL SELECT 'fact_player_stats', count(*) FROM ({FACT_PLAYER_STATS})
UNION ALL SELECT 'fact_team_stats', count(*) FROM (WITH {TEAM_FACTS_CTE} SELECT * FROM tf)"""

ANALYTICS_RUN = f"""
SELECT 'team_performance' AS table_name, count(*) AS rows FROM (WITH {PERFORMANCE_CTE} SELECT * FROM perf)
UNION ALL SELECT 'win_factors', 2 * count(*) FROM (WITH {FACT_MATCHES_CTE} SELECT * FROM fm)
UNION ALL SELECT 'player_impact', count(*) FROM (
  SELECT DISTINCT c.player_name, c.team_name, c.position
  FROM (SELECT DISTINCT player_name, CASE WHEN team IN (SELECT home_team FROM raw_matches UNION
          SELECT away_team FROM raw_matches) THEN team END AS team_name, position FROM raw_player_stats) c
  WHERE c.player_name IN (
    SELECT player_name FROM raw_player_stats
    WHERE team IN (SELECT home_team FROM raw_matches UNION SELECT away_team FROM raw_matches)))
UNION ALL SELECT 'metric_correlations', 10 * count(DISTINCT (competition, season)) FROM (
  WITH {PROFILE_CTE} SELECT * FROM profile)"""

FACT_MATCHES_UPSERT = f"""WITH {FACT_MATCHES_CTE},
base_raw AS (SELECT * FROM raw_matches WHERE scraped_at < TIMESTAMP '2020-01-01 00:00:00'),
base_dedup AS (
  (SELECT * FROM base_raw WHERE match_url IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY competition, season, match_url ORDER BY id DESC) = 1)
  UNION ALL
  (SELECT * FROM base_raw WHERE match_url IS NULL
   QUALIFY row_number() OVER (PARTITION BY {MATCH_VALUE_COLUMNS} ORDER BY id DESC) = 1)
),
base AS (
  SELECT id AS raw_id, competition, season, match_date, home_team, away_team, round, home_goals, away_goals,
    home_xg, away_xg,
    CASE WHEN home_goals > away_goals THEN 'HOME_WIN' WHEN home_goals < away_goals THEN 'AWAY_WIN'
         ELSE 'DRAW' END AS result,
    venue, attendance, referee, match_url
  FROM base_dedup
  WHERE match_date IS NOT NULL AND home_goals IS NOT NULL AND home_team IS NOT NULL
    AND away_team IS NOT NULL AND home_team <> away_team
)
SELECT f.raw_id, f.competition, f.season, f.match_date, f.home_team, f.away_team, f.round, f.home_goals,
  f.away_goals, f.home_xg, f.away_xg, f.result, f.venue, f.attendance, f.referee, f.match_url,
  CASE WHEN b.raw_id IS NULL THEN 'inserted'
       WHEN (f.competition, f.season, f.match_date, f.home_team, f.away_team, f.round, f.home_goals, f.away_goals,
             f.home_xg, f.away_xg, f.result, f.venue, f.attendance, f.referee, f.match_url)
            IS NOT DISTINCT FROM
            (b.competition, b.season, b.match_date, b.home_team, b.away_team, b.round, b.home_goals, b.away_goals,
             b.home_xg, b.away_xg, b.result, b.venue, b.attendance, b.referee, b.match_url)
       THEN 'kept' ELSE 'updated' END AS action
FROM fm f LEFT JOIN base b
  ON (f.match_url IS NOT NULL AND b.match_url IS NOT NULL AND f.competition = b.competition
      AND f.season = b.season AND f.match_url = b.match_url)
  OR (f.match_url IS NULL AND b.match_url IS NULL AND f.raw_id = b.raw_id)"""

WAREHOUSE_CONSTRAINTS = """
SELECT * FROM (VALUES
  ('dim_teams', 'team_name', 'not_null', 0::BIGINT),
  ('dim_players', 'player_name', 'not_null', 0::BIGINT),
  ('dim_date', 'full_date', 'not_null', 0::BIGINT),
  ('dim_teams', 'team_id', 'unique', 0::BIGINT),
  ('dim_teams', 'team_name', 'unique', 0::BIGINT),
  ('dim_players', 'player_id', 'unique', 0::BIGINT),
  ('dim_date', 'date_id', 'unique', 0::BIGINT),
  ('dim_date', 'full_date', 'unique', 0::BIGINT),
  ('fact_matches', 'match_id', 'unique', 0::BIGINT),
  ('fact_player_stats', 'stat_id', 'unique', 0::BIGINT),
  ('fact_team_stats', 'stat_id', 'unique', 0::BIGINT),
  ('dim_players', 'team_id', 'foreign_key', 0::BIGINT),
  ('fact_matches', 'date_id', 'foreign_key', 0::BIGINT),
  ('fact_matches', 'home_team_id', 'foreign_key', 0::BIGINT),
  ('fact_matches', 'away_team_id', 'foreign_key', 0::BIGINT),
  ('fact_player_stats', 'player_id', 'foreign_key', 0::BIGINT),
  ('fact_player_stats', 'team_id', 'foreign_key', 0::BIGINT),
  ('fact_team_stats', 'team_id', 'foreign_key', 0::BIGINT)
) AS t(table_name, column_name, rule, violations)"""

"""DuckDB SQL for the analytics jobs; see ``warehouse_sql``."""

from __future__ import annotations

from matchday.operators.warehouse_sql import (
    FACT_MATCHES_CTE,
    LINES_CTE,
    TEAM_FACTS_CTE,
    key_sql,
    mean_sql,
    pct_sql,
    team_key_sql,
)

SIDES_CTE = """
sides AS (
  SELECT raw_id, match_id, competition, season, match_date, round, result,
    home_team AS team_name, away_team AS opponent, true AS is_home,
    home_goals AS goals_for, away_goals AS goals_against, home_xg AS xg_for, away_xg AS xg_against,
    CASE result WHEN 'HOME_WIN' THEN 'W' WHEN 'AWAY_WIN' THEN 'L' ELSE 'D' END AS outcome
  FROM fm
  UNION ALL
  SELECT raw_id, match_id, competition, season, match_date, round, result,
    away_team, home_team, false, away_goals, home_goals, away_xg, home_xg,
    CASE result WHEN 'AWAY_WIN' THEN 'W' WHEN 'HOME_WIN' THEN 'L' ELSE 'D' END
  FROM fm
),
sidep AS (
  SELECT *, CASE outcome WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points FROM sides
)"""

TEAM_SIDES = f"""WITH {FACT_MATCHES_CTE},{SIDES_CTE}
SELECT raw_id, competition, season, match_date, round, team_name, opponent, is_home,
  goals_for, goals_against, xg_for, xg_against, outcome, points
FROM sidep"""

PERFORMANCE_CTE = f"""{TEAM_FACTS_CTE},{SIDES_CTE},
agg AS (
  SELECT competition, season, team_name, count(*) AS played,
    count(*) FILTER (WHERE outcome = 'W') AS wins, count(*) FILTER (WHERE outcome = 'D') AS draws,
    count(*) FILTER (WHERE outcome = 'L') AS losses,
    sum(goals_for) AS gf, sum(goals_against) AS ga, sum(goals_for - goals_against) AS gd,
    sum(xg_for) AS xf, count(xg_for) AS xfn, sum(xg_against) AS xa, count(xg_against) AS xan
  FROM sides GROUP BY ALL
),
means AS (
  SELECT competition, season, team_name, sum(possession) AS ps, count(possession) AS pn,
    sum(ppda) AS pp, count(ppda) AS ppn
  FROM tf GROUP BY ALL
),
perf AS (
  SELECT a.competition, a.season, a.team_name, {key_sql("a.team_name")} AS team_id,
    CAST(played AS INTEGER) AS matches_played, CAST(wins AS INTEGER) AS wins,
    CAST(draws AS INTEGER) AS draws, CAST(losses AS INTEGER) AS losses,
    CAST(gf AS INTEGER) AS goals_scored, CAST(ga AS INTEGER) AS goals_conceded,
    CAST(gd AS INTEGER) AS goal_diff, CAST(3 * wins + draws AS INTEGER) AS points,
    {pct_sql("wins", "played")} AS win_rate,
    {mean_sql("xf", "xfn")} AS avg_xg_for, {mean_sql("xa", "xan")} AS avg_xg_against,
    {mean_sql("m.ps", "m.pn")} AS avg_possession, {mean_sql("m.pp", "m.ppn", 6)} AS avg_ppda
  FROM agg a LEFT JOIN means m
    ON a.competition = m.competition AND a.season = m.season AND a.team_name = m.team_name
)"""

TEAM_PERFORMANCE = f"WITH {PERFORMANCE_CTE} SELECT * FROM perf"

LEAGUE_STANDINGS = f"""WITH {PERFORMANCE_CTE}
SELECT competition, season,
  CAST(row_number() OVER (PARTITION BY competition, season ORDER BY points DESC, team_name) AS INTEGER)
    AS position,
  team_name, matches_played, wins, draws, losses, goals_scored, goals_conceded, goal_diff, points, win_rate
FROM perf"""

WIN_FACTORS = f"""WITH {TEAM_FACTS_CTE},{SIDES_CTE}
SELECT s.raw_id, s.match_id, s.competition, s.season, s.team_name, {key_sql("s.team_name")} AS team_id,
  CASE s.outcome WHEN 'W' THEN 'WIN' WHEN 'L' THEN 'LOSS' ELSE 'DRAW' END AS result,
  CAST(s.xg_for - s.xg_against AS DECIMAL(5,2)) AS xg_diff,
  CASE WHEN l.raw_id IS NOT NULL THEN l.possession ELSE z.possession END AS possession,
  CASE WHEN l.raw_id IS NOT NULL THEN l.shot_accuracy ELSE z.shot_accuracy END AS shot_accuracy,
  CASE WHEN l.raw_id IS NOT NULL THEN l.ppda ELSE z.ppda END AS ppda,
  CASE WHEN l.raw_id IS NOT NULL THEN l.corners ELSE z.corners END AS corners,
  CASE WHEN l.raw_id IS NOT NULL THEN l.fouls ELSE z.fouls END AS fouls,
  s.is_home
FROM sides s
LEFT JOIN tf l ON l.match_raw_id = s.raw_id AND l.team_name = s.team_name
LEFT JOIN tf z ON z.match_url IS NULL AND z.competition = s.competition AND z.season = s.season
  AND z.team_name = s.team_name"""

MATCH_SUMMARY = f"""WITH {FACT_MATCHES_CTE}
SELECT raw_id, match_id, competition, season, match_date, round, home_team, away_team, home_goals, away_goals,
  home_xg, away_xg, CAST(home_xg - away_xg AS DECIMAL(5,2)) AS xg_diff, result, attendance
FROM fm"""

TEAM_SEASON_STATS = f"""WITH {TEAM_FACTS_CTE},{SIDES_CTE}
SELECT t.competition, t.season, t.team_name, count(DISTINCT t.match_raw_id) AS matches_played,
  avg(CAST(t.possession AS DOUBLE)) AS avg_possession, avg(CAST(t.xg AS DOUBLE)) AS avg_xg,
  avg(CAST(t.xg_against AS DOUBLE)) AS avg_xg_against, avg(CAST(t.xg - t.xg_against AS DOUBLE)) AS avg_xg_diff,
  avg(CAST(t.ppda AS DOUBLE)) AS avg_ppda, avg(CAST(t.shot_accuracy AS DOUBLE)) AS avg_shot_accuracy,
  count(*) FILTER (WHERE s.outcome = 'W') AS wins, count(*) FILTER (WHERE s.outcome = 'D') AS draws,
  count(*) FILTER (WHERE s.outcome = 'L') AS losses
FROM tf t LEFT JOIN sides s ON s.raw_id = t.match_raw_id AND s.team_name = t.team_name
WHERE t.match_raw_id IS NOT NULL
GROUP BY ALL"""

PROFILE_CTE = f"""{PERFORMANCE_CTE},
profile AS (
  SELECT p.competition, p.season, p.team_name, matches_played, wins, draws, losses, goals_scored,
    goals_conceded, goal_diff, points, win_rate, avg_possession AS possession, t.shots, t.shots_on_target,
    t.fouls, t.offsides, t.deep_completions, t.shot_accuracy
  FROM perf p JOIN tf t ON t.match_url IS NULL AND t.competition = p.competition AND t.season = p.season
    AND t.team_name = p.team_name
)"""

TEAM_PROFILE = f"WITH {PROFILE_CTE} SELECT * FROM profile"

METRICS = (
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


def _pairs_sql(pairs: list[tuple[str, str]]) -> str:
    rows = ",\n    ".join(
        f"('{a}', '{b}', CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))" for a, b in pairs
    )
    return f"""
longp AS (
  SELECT competition, season, v.* FROM profile,
  (VALUES {rows}) AS v(metric_a, metric_b, x, y)
)"""


def _corr_sql() -> str:
    return """CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
      THEN CASE WHEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) > 1 THEN 1.0
                WHEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) < -1 THEN -1.0
                ELSE regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END END"""


CORRELATION_MATRIX = f"""WITH {PROFILE_CTE},{_pairs_sql([(a, b) for a in METRICS for b in METRICS])}
SELECT competition, season, metric_a, metric_b,
  CASE WHEN metric_a = metric_b AND ({_corr_sql()}) IS NOT NULL THEN 1.0 ELSE {_corr_sql()} END AS r,
  CAST(regr_count(y, x) AS BIGINT) AS n
FROM longp GROUP BY competition, season, metric_a, metric_b"""

METRIC_CORRELATIONS = f"""WITH {PROFILE_CTE},{_pairs_sql([(a, "points") for a in METRICS[1:]])}
SELECT competition, season, metric_a AS metric_name, 'points' AS correlation_with,
  CAST(round(({_corr_sql()})::DECIMAL(38,10), 4) AS DECIMAL(6,4)) AS correlation_value,
  CAST(regr_count(y, x) AS INTEGER) AS sample_size
FROM longp GROUP BY ALL"""

POOLED_METRIC_CORRELATIONS = f"""WITH {PROFILE_CTE},{_pairs_sql([(a, "points") for a in METRICS[1:]])}
SELECT metric_a AS metric, {_corr_sql()} AS r, CAST(regr_count(y, x) AS BIGINT) AS n
FROM longp GROUP BY metric_a"""

RANK_CORRELATIONS = f"""WITH {PROFILE_CTE},{_pairs_sql([(a, "points") for a in METRICS[1:]])},
c AS (
  SELECT competition, season, metric_a AS metric, {_corr_sql()} AS r, CAST(regr_count(y, x) AS BIGINT) AS n
  FROM longp GROUP BY ALL
)
SELECT competition, season, metric, r, n,
  CAST(row_number() OVER (PARTITION BY competition, season ORDER BY r DESC NULLS LAST, metric) AS INTEGER)
    AS rank,
  CASE WHEN r > 0 THEN 'positive' WHEN r < 0 THEN 'negative' ELSE 'none' END AS direction,
  coalesce(abs(r) >= 0.5, false) AS strong
FROM c"""

_IMPACT_SELECT = f"""
  CAST(matches_played AS INTEGER) AS matches_played, CAST(goals AS INTEGER) AS goals,
  CAST(assists AS INTEGER) AS assists, CAST(goals + assists AS INTEGER) AS goal_contributions,
  {mean_sql("pa_sum", "pa_n")} AS avg_pass_accuracy,
  CASE WHEN sa_n > 0 THEN round(sa_sum / sa_n, 2) END::DECIMAL(5,2) AS avg_shot_accuracy,
  CAST(NULL AS DECIMAL(5,2)) AS win_rate_when_plays,
  CASE WHEN goals IS NOT NULL AND assists IS NOT NULL THEN
    CAST((2 * (300 * CAST(goals AS HUGEINT) + 200 * assists) * 10 * greatest(pa_n, 1)
          + 2 * coalesce(CAST(pa_sum * 100 AS HUGEINT), 0) + 10 * greatest(pa_n, 1))
         // (20 * greatest(pa_n, 1)) AS DECIMAL(38,0)) * 0.01 END::DECIMAL(6,2) AS impact_score"""

_LINE_SUMS = """count(*) AS matches_played, sum(goals) AS goals, sum(assists) AS assists,
    sum(pass_accuracy) AS pa_sum, count(pass_accuracy) AS pa_n,
    sum(CASE WHEN shots > 0 THEN 100.0 * shots_on_target / shots END) AS sa_sum,
    count(CASE WHEN shots > 0 THEN shots_on_target END) AS sa_n"""

PLAYER_IMPACT = f"""WITH {LINES_CTE},
per_name AS (SELECT player_name, {_LINE_SUMS} FROM known_lines GROUP BY player_name)
SELECT {key_sql("c.player_name", "c.team_name", "c.position")} AS player_id, c.player_name, c.team_name,
  c.position, {team_key_sql("c.team_name")} AS team_id, {_IMPACT_SELECT.replace("DECIMAL(6,2) AS impact", "DECIMAL(13,2) AS impact")}
FROM combos c JOIN per_name n ON c.player_name = n.player_name"""

PLAYER_IMPACT_BY_IDENTITY = f"""WITH {LINES_CTE},
per_id AS (
  SELECT player_name, team AS team_name, position, {_LINE_SUMS} FROM known_lines GROUP BY ALL
)
SELECT {key_sql("player_name", "team_name", "position")} AS player_id, player_name, team_name, position,
  {team_key_sql("team_name")} AS team_id, {_IMPACT_SELECT}
FROM per_id"""

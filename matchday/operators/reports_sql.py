"""DuckDB SQL for the report jobs; see ``warehouse_sql``."""

from __future__ import annotations

from matchday.operators.analytics_sql import PERFORMANCE_CTE, PROFILE_CTE, SIDES_CTE
from matchday.operators.warehouse_sql import FACT_MATCHES_CTE, PLAIN_LINES_CTE, TEAM_FACTS_CTE

_SIDES = f"{FACT_MATCHES_CTE},{SIDES_CTE}"


def _share(label: str) -> str:
    return f"100.0 * count(*) FILTER (WHERE result = '{label}') / count(*)"


MATCH_LIST = f"""WITH {FACT_MATCHES_CTE}
SELECT raw_id, competition, season, match_date, round, home_team, away_team, home_goals, away_goals,
  home_xg, away_xg, CAST(home_xg - away_xg AS DECIMAL(5,2)) AS xg_diff, result, attendance,
  CAST(row_number() OVER (PARTITION BY competition, season ORDER BY match_date, raw_id) AS INTEGER) AS seq
FROM fm"""

RESULT_DISTRIBUTION = f"""WITH {FACT_MATCHES_CTE}
SELECT competition, season, result, count(*) AS matches,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY competition, season) AS share_pct
FROM fm GROUP BY competition, season, result"""

GOAL_AVERAGES = f"""WITH {FACT_MATCHES_CTE}
SELECT competition, season, count(*) AS matches, avg(home_goals) AS avg_home_goals,
  avg(away_goals) AS avg_away_goals, avg(home_goals + away_goals) AS avg_total_goals
FROM fm GROUP BY ALL"""

GOALS_PER_ROUND = f"""WITH {FACT_MATCHES_CTE},
scope AS (SELECT competition, season, avg(home_goals + away_goals) AS scope_avg_goals FROM fm GROUP BY ALL)
SELECT f.competition, f.season, f.round,
  CASE WHEN regexp_full_match(f.round, '[+-]?[0-9]+') THEN TRY_CAST(f.round AS INTEGER) END AS round_no,
  count(*) AS matches, avg(f.home_goals + f.away_goals) AS avg_total_goals, any_value(s.scope_avg_goals)
    AS scope_avg_goals
FROM fm f JOIN scope s ON f.competition = s.competition AND f.season = s.season
WHERE f.round IS NOT NULL
GROUP BY f.competition, f.season, f.round"""

SCORELINE_FREQUENCY = f"""WITH {FACT_MATCHES_CTE}
SELECT competition, season, home_goals, away_goals, count(*) AS matches,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY competition, season) AS share_pct
FROM fm WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
GROUP BY competition, season, home_goals, away_goals"""

BIGGEST_WINS = f"""WITH {FACT_MATCHES_CTE},
r AS (
  SELECT raw_id, competition, season, home_team, away_team, home_goals, away_goals,
    CAST(abs(home_goals - away_goals) AS INTEGER) AS margin,
    CAST(row_number() OVER (PARTITION BY competition, season
      ORDER BY abs(home_goals - away_goals) DESC, home_goals + away_goals DESC, raw_id) AS INTEGER) AS rank
  FROM fm WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL AND home_goals <> away_goals
)
SELECT * FROM r WHERE rank <= 10"""

REFEREE_SUMMARY = f"""WITH {FACT_MATCHES_CTE}
SELECT competition, season, referee, count(*) AS matches, avg(home_goals + away_goals) AS avg_total_goals,
  {_share("HOME_WIN")} AS home_win_pct, {_share("DRAW")} AS draw_pct, {_share("AWAY_WIN")} AS away_win_pct
FROM fm WHERE referee IS NOT NULL AND referee <> '' GROUP BY ALL"""

HOME_ATTENDANCE = f"""WITH {FACT_MATCHES_CTE}
SELECT competition, season, home_team, count(*) AS home_matches, count(attendance) AS reported,
  avg(attendance) AS avg_attendance, max(attendance) AS max_attendance,
  CAST(sum(attendance) AS BIGINT) AS total_attendance
FROM fm GROUP BY ALL"""

RESULTS_BY_WEEKDAY = f"""WITH {FACT_MATCHES_CTE}
SELECT competition, season, CAST(dayofweek(match_date) AS INTEGER) AS day_of_week,
  any_value(rpad(dayname(match_date), 9, ' ')) AS day_name, dayofweek(match_date) IN (0, 6) AS is_weekend,
  count(*) AS matches, avg(home_goals + away_goals) AS avg_total_goals,
  {_share("HOME_WIN")} AS home_win_pct, {_share("DRAW")} AS draw_pct, {_share("AWAY_WIN")} AS away_win_pct
FROM fm GROUP BY competition, season, dayofweek(match_date)"""

MONTHLY_GOALS = f"""WITH {FACT_MATCHES_CTE}
SELECT competition, CAST(year(match_date) AS INTEGER) AS year, CAST(month(match_date) AS INTEGER) AS month,
  count(*) AS matches, count(home_goals + away_goals) AS scored,
  CAST(coalesce(sum(home_goals + away_goals), 0) AS BIGINT) AS goals,
  CASE WHEN count(home_goals + away_goals) > 0
    THEN sum(home_goals + away_goals) / count(home_goals + away_goals) END AS avg_goals
FROM fm GROUP BY ALL"""

SEASON_COMPLETENESS = f"""WITH {FACT_MATCHES_CTE},
pairs AS (SELECT competition, season, home_team, away_team, count(*) AS n FROM fm GROUP BY ALL),
teams AS (
  SELECT competition, season, count(DISTINCT t) AS teams
  FROM (SELECT competition, season, home_team AS t FROM fm UNION ALL SELECT competition, season, away_team FROM fm)
  GROUP BY ALL
)
SELECT p.competition, p.season, any_value(t.teams) AS teams, CAST(sum(n) AS BIGINT) AS matches,
  count(*) AS distinct_pairs, count(*) FILTER (WHERE n > 1) AS repeated_pairs,
  any_value(t.teams) * (any_value(t.teams) - 1) AS expected_pairs,
  any_value(t.teams) * (any_value(t.teams) - 1) - count(*) AS missing_pairs
FROM pairs p JOIN teams t ON p.competition = t.competition AND p.season = t.season
GROUP BY p.competition, p.season"""

HEAD_TO_HEAD = f"""WITH {FACT_MATCHES_CTE},
r AS (
  SELECT competition, least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
    CASE WHEN home_team < away_team THEN home_goals ELSE away_goals END AS a_goals,
    CASE WHEN home_team < away_team THEN away_goals ELSE home_goals END AS b_goals,
    CASE WHEN home_team < away_team THEN result = 'HOME_WIN' ELSE result = 'AWAY_WIN' END AS a_win,
    CASE WHEN home_team < away_team THEN result = 'AWAY_WIN' ELSE result = 'HOME_WIN' END AS b_win,
    result = 'DRAW' AS draw
  FROM fm
)
SELECT competition, team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE a_win) AS a_wins,
  count(*) FILTER (WHERE b_win) AS b_wins, count(*) FILTER (WHERE draw) AS draws,
  CAST(sum(a_goals) AS BIGINT) AS a_goals, CAST(sum(b_goals) AS BIGINT) AS b_goals
FROM r GROUP BY ALL"""

SEASON_TOTALS = f"""WITH {FACT_MATCHES_CTE},{PLAIN_LINES_CTE},
lc AS (SELECT competition, season, count(*) AS n FROM lines GROUP BY ALL)
SELECT f.competition, f.season, count(*) AS matches, CAST(coalesce(any_value(lc.n), 0) AS BIGINT) AS player_lines,
  avg(home_goals + away_goals) AS avg_goals, {_share("HOME_WIN")} AS home_win_pct,
  {_share("DRAW")} AS draw_pct, {_share("AWAY_WIN")} AS away_win_pct
FROM fm f LEFT JOIN lc ON f.competition = lc.competition AND f.season = lc.season
GROUP BY f.competition, f.season"""

HOME_AWAY_TABLE = f"""WITH {_SIDES}
SELECT competition, season, team_name, CASE WHEN is_home THEN 'home' ELSE 'away' END AS side,
  CAST(count(*) AS INTEGER) AS played, CAST(count(*) FILTER (WHERE outcome = 'W') AS INTEGER) AS wins,
  CAST(count(*) FILTER (WHERE outcome = 'D') AS INTEGER) AS draws,
  CAST(count(*) FILTER (WHERE outcome = 'L') AS INTEGER) AS losses,
  CAST(sum(goals_for) AS INTEGER) AS goals_for, CAST(sum(goals_against) AS INTEGER) AS goals_against,
  CAST(sum(points) AS INTEGER) AS points
FROM sidep GROUP BY ALL"""

ALL_TIME_TABLE = f"""WITH {_SIDES}
SELECT competition, team_name, CAST(count(DISTINCT season) AS INTEGER) AS seasons, count(*) AS played,
  count(*) FILTER (WHERE outcome = 'W') AS wins, count(*) FILTER (WHERE outcome = 'D') AS draws,
  count(*) FILTER (WHERE outcome = 'L') AS losses, CAST(sum(goals_for) AS BIGINT) AS goals_for,
  CAST(sum(goals_against) AS BIGINT) AS goals_against, CAST(sum(goals_for - goals_against) AS BIGINT) AS goal_diff,
  3 * count(*) FILTER (WHERE outcome = 'W') + count(*) FILTER (WHERE outcome = 'D') AS points
FROM sidep GROUP BY ALL"""

CLEAN_SHEETS = f"""WITH {_SIDES}
SELECT competition, season, team_name, CAST(count(*) AS INTEGER) AS matches,
  CAST(count(*) FILTER (WHERE goals_against = 0) AS INTEGER) AS clean_sheets,
  CAST(count(*) FILTER (WHERE goals_for = 0) AS INTEGER) AS failed_to_score,
  CAST(count(*) FILTER (WHERE goals_for > 0 AND goals_against > 0) AS INTEGER) AS both_scored
FROM sidep WHERE goals_for IS NOT NULL AND goals_against IS NOT NULL GROUP BY ALL"""

HOME_AWAY_WIN_RATES = f"""WITH {_SIDES},
a AS (
  SELECT competition, season, team_name, count(*) FILTER (WHERE is_home) AS home_games,
    count(*) FILTER (WHERE is_home AND result = 'HOME_WIN') AS home_wins,
    count(*) FILTER (WHERE NOT is_home) AS away_games,
    count(*) FILTER (WHERE NOT is_home AND result = 'AWAY_WIN') AS away_wins
  FROM sidep GROUP BY ALL
)
SELECT competition, season, team_name, home_games, home_wins, 100.0 * home_wins / home_games AS home_win_pct,
  away_games, away_wins, 100.0 * away_wins / away_games AS away_win_pct
FROM a WHERE home_games > 0 AND away_games > 0"""

XG_PERFORMANCE = f"""WITH {_SIDES}
SELECT competition, season, team_name, CAST(count(*) AS INTEGER) AS matches,
  CAST(sum(goals_for) AS INTEGER) AS goals_for, CAST(sum(goals_against) AS INTEGER) AS goals_against,
  CAST(sum(xg_for) AS DECIMAL(12,2)) AS xg_for, CAST(sum(xg_against) AS DECIMAL(12,2)) AS xg_against,
  CAST(sum(goals_for) - sum(xg_for) AS DECIMAL(12,2)) AS finishing,
  CAST(sum(xg_against) - sum(goals_against) AS DECIMAL(12,2)) AS keeping
FROM sidep
WHERE xg_for IS NOT NULL AND xg_against IS NOT NULL AND goals_for IS NOT NULL AND goals_against IS NOT NULL
GROUP BY ALL"""

TEAM_FORM = f"""WITH {_SIDES}
SELECT raw_id, competition, season, team_name, match_date,
  CAST(row_number() OVER w AS INTEGER) AS seq,
  string_agg(outcome, '' ORDER BY match_date, raw_id) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS form,
  CAST(sum(points) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS INTEGER) AS form_points
FROM sidep
WINDOW w AS (PARTITION BY competition, season, team_name ORDER BY match_date, raw_id)"""

UNBEATEN_RUNS = f"""WITH {_SIDES},
o AS (
  SELECT competition, season, team_name, outcome,
    row_number() OVER (PARTITION BY competition, season, team_name ORDER BY match_date, raw_id) AS seq
  FROM sidep
),
lastl AS (
  SELECT competition, season, team_name, count(*) AS matches, max(seq) AS n,
    coalesce(max(seq) FILTER (WHERE outcome = 'L'), 0) AS last_loss
  FROM o GROUP BY ALL
),
runs AS (
  SELECT competition, season, team_name, outcome,
    seq - row_number() OVER (PARTITION BY competition, season, team_name, outcome <> 'L' ORDER BY seq) AS g_unbeaten,
    seq - row_number() OVER (PARTITION BY competition, season, team_name, outcome = 'W' ORDER BY seq) AS g_win
  FROM o
),
u AS (
  SELECT competition, season, team_name, max(c) AS longest_unbeaten FROM (
    SELECT competition, season, team_name, g_unbeaten, count(*) AS c FROM runs WHERE outcome <> 'L' GROUP BY ALL
  ) GROUP BY ALL
),
w AS (
  SELECT competition, season, team_name, max(c) AS longest_winning FROM (
    SELECT competition, season, team_name, g_win, count(*) AS c FROM runs WHERE outcome = 'W' GROUP BY ALL
  ) GROUP BY ALL
)
SELECT l.competition, l.season, l.team_name, CAST(l.matches AS INTEGER) AS matches,
  CAST(coalesce(u.longest_unbeaten, 0) AS INTEGER) AS longest_unbeaten,
  CAST(coalesce(w.longest_winning, 0) AS INTEGER) AS longest_winning,
  CAST(l.n - l.last_loss AS INTEGER) AS current_unbeaten
FROM lastl l
LEFT JOIN u USING (competition, season, team_name)
LEFT JOIN w USING (competition, season, team_name)"""

STANDINGS_BY_ROUND = f"""WITH {_SIDES},
s AS (
  SELECT *, TRY_CAST(round AS INTEGER) AS round_no FROM sidep WHERE regexp_full_match(round, '[+-]?[0-9]+')
),
rounds AS (SELECT DISTINCT competition, season, round_no FROM s),
teams AS (SELECT DISTINCT competition, season, team_name FROM s),
cum AS (
  SELECT r.competition, r.season, r.round_no, t.team_name,
    CAST(count(s.raw_id) AS INTEGER) AS played, CAST(coalesce(sum(s.points), 0) AS INTEGER) AS points,
    CAST(sum(s.goals_for) AS INTEGER) AS goals_for, CAST(sum(s.goals_for - s.goals_against) AS INTEGER) AS goal_diff
  FROM rounds r JOIN teams t ON r.competition = t.competition AND r.season = t.season
  JOIN s ON s.competition = r.competition AND s.season = r.season AND s.team_name = t.team_name
    AND s.round_no <= r.round_no
  GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY competition, season, round_no ORDER BY points DESC, team_name)
  AS INTEGER) AS position
FROM cum"""

COMPARE_TEAMS = f"""WITH {PROFILE_CTE},
long AS (
  SELECT competition, season, team_name, v.metric, v.value FROM profile,
  (VALUES ('points', CAST(points AS DOUBLE)), ('goals_scored', CAST(goals_scored AS DOUBLE)),
          ('possession', CAST(possession AS DOUBLE)), ('shots_on_target', CAST(shots_on_target AS DOUBLE)),
          ('shot_accuracy', CAST(shot_accuracy AS DOUBLE))) AS v(metric, value)
)
SELECT competition, season, metric, team_name, value,
  CAST(row_number() OVER (PARTITION BY competition, season, metric ORDER BY value DESC NULLS LAST, team_name)
    AS INTEGER) AS rank
FROM long"""

_STANDINGS_CTE = f"""{PERFORMANCE_CTE},
st AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY competition, season ORDER BY points DESC, team_name) AS INTEGER)
    AS position
  FROM perf
)"""

SEASON_TOP_TEAMS = f"""WITH {_STANDINGS_CTE}
SELECT competition, season, position, team_name, points, wins, draws, losses, goals_scored, win_rate
FROM st WHERE position <= 5"""

SEASON_OVER_SEASON = f"""WITH {_STANDINGS_CTE},
p AS (
  SELECT *,
    lag(season) OVER w AS prev_season, lag(points) OVER w AS prev_points, lag(position) OVER w AS prev_position
  FROM st
  WINDOW w AS (PARTITION BY competition, team_name ORDER BY TRY_CAST(substr(season, 1, 4) AS INTEGER), season)
)
SELECT competition, season, team_name, prev_season, points, prev_points,
  CAST(points - prev_points AS INTEGER) AS points_change, position, prev_position
FROM p WHERE prev_season IS NOT NULL"""

_MATCH_LOG_CTE = f"""{TEAM_FACTS_CTE},{SIDES_CTE},
log AS (
  SELECT s.raw_id, s.competition, s.season, s.match_date, s.team_name,
    CASE WHEN s.is_home THEN 'Casa' ELSE 'Fora' END AS mando,
    CASE WHEN s.outcome = 'W' THEN 1 ELSE 0 END AS win, s.goals_for, s.goals_against, s.result,
    t.possession, t.shots, t.shots_on_target, t.fouls, t.offsides, t.shot_accuracy
  FROM sides s JOIN tf t ON t.match_url IS NULL AND t.competition = s.competition AND t.season = s.season
    AND t.team_name = s.team_name
)"""

TEAM_MATCH_LOG = f"WITH {_MATCH_LOG_CTE} SELECT * FROM log"

VENUE_WIN_RATE = f"""WITH {_MATCH_LOG_CTE}
SELECT competition, season, team_name,
  coalesce(100.0 * avg(win) FILTER (WHERE mando = 'Casa'), 0.0) AS casa_win_pct,
  coalesce(100.0 * avg(win) FILTER (WHERE mando = 'Fora'), 0.0) AS fora_win_pct
FROM log GROUP BY ALL"""

SQUAD_STATS_COVERAGE = f"""WITH {_SIDES},
sc AS (SELECT competition, season, team_name, count(*) AS sides FROM sidep GROUP BY ALL),
tu AS (SELECT DISTINCT competition, season, team AS team_name, match_url FROM raw_team_stats),
st AS (
  SELECT tu.competition, tu.season, tu.team_name,
    bool_or(tu.match_url IS NULL) AS has_season_row, count(tu.match_url) AS match_lines,
    count(fm.raw_id) AS linked_lines
  FROM tu LEFT JOIN fm ON fm.competition = tu.competition AND fm.season = tu.season AND fm.match_url = tu.match_url
  GROUP BY ALL
)
SELECT coalesce(sc.competition, st.competition) AS competition, coalesce(sc.season, st.season) AS season,
  coalesce(sc.team_name, st.team_name) AS team_name, CAST(coalesce(sc.sides, 0) AS BIGINT) AS sides,
  coalesce(st.has_season_row, false) AS has_season_row, CAST(coalesce(st.match_lines, 0) AS BIGINT) AS match_lines,
  CAST(coalesce(st.linked_lines, 0) AS BIGINT) AS linked_lines
FROM sc FULL JOIN st ON sc.competition = st.competition AND sc.season = st.season AND sc.team_name = st.team_name"""

TOP_SCORERS = f"""WITH {PLAIN_LINES_CTE},
r AS (
  SELECT raw_id, competition, season, player_name, team, position, goals, assists, minutes_played,
    CAST(rank() OVER (PARTITION BY competition, season ORDER BY goals DESC) AS INTEGER) AS rank
  FROM lines WHERE goals IS NOT NULL
)
SELECT * FROM r WHERE rank <= 10"""

PLAYER_PER90 = f"""WITH {PLAIN_LINES_CTE}
SELECT raw_id, competition, season, player_name, team, minutes_played,
  90.0 * goals / minutes_played AS goals_per90, 90.0 * assists / minutes_played AS assists_per90,
  90.0 * shots / minutes_played AS shots_per90
FROM lines WHERE minutes_played >= 900"""

PLAYER_DISCIPLINE = f"""WITH {PLAIN_LINES_CTE}
SELECT competition, season, team, count(*) AS lines, CAST(sum(yellow_cards) AS BIGINT) AS yellow_cards,
  CAST(sum(red_cards) AS BIGINT) AS red_cards,
  count(*) FILTER (WHERE yellow_cards > 0 OR red_cards > 0) AS players_booked,
  count(*) FILTER (WHERE red_cards > 0) AS sent_off
FROM lines GROUP BY ALL"""

PLAYER_MULTI_TEAM = f"""WITH {PLAIN_LINES_CTE}
SELECT competition, season, player_name, list_sort(list_distinct(list(team))) AS teams, count(*) AS lines,
  CAST(sum(goals) AS BIGINT) AS goals
FROM lines GROUP BY ALL
HAVING count(DISTINCT team) > 1"""

PLAYER_GOAL_RECONCILIATION = f"""WITH {PERFORMANCE_CTE},{PLAIN_LINES_CTE},
pg AS (
  SELECT competition, season, team AS team_name, CAST(sum(goals) AS BIGINT) AS player_goals
  FROM lines WHERE team IS NOT NULL GROUP BY ALL
)
SELECT coalesce(p.competition, pg.competition) AS competition, coalesce(p.season, pg.season) AS season,
  coalesce(p.team_name, pg.team_name) AS team_name, CAST(p.goals_scored AS BIGINT) AS match_goals,
  pg.player_goals, CAST(p.goals_scored AS BIGINT) - pg.player_goals AS difference
FROM perf p FULL JOIN pg ON p.competition = pg.competition AND p.season = pg.season AND p.team_name = pg.team_name"""

REFEREE_HOME_BIAS = f"""WITH {FACT_MATCHES_CTE},
r AS (
  SELECT competition, season, referee, count(*) AS matches,
    count(*) FILTER (WHERE result = 'HOME_WIN') AS home_wins
  FROM fm WHERE referee IS NOT NULL AND referee <> '' GROUP BY ALL
),
s AS (
  SELECT competition, season, count(*) FILTER (WHERE result = 'HOME_WIN') / count(*) AS scope_home_win_share
  FROM fm GROUP BY ALL
),
j AS (
  SELECT r.*, s.scope_home_win_share, home_wins / matches AS p, 1.96 * 1.96 AS z2, CAST(matches AS DOUBLE) AS n
  FROM r JOIN s USING (competition, season)
),
w AS (
  SELECT *, (p + z2 / (2 * n)) / (1 + z2 / n) AS center,
    1.96 * sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n) AS half
  FROM j
)
SELECT competition, season, referee, matches, home_wins, p AS home_win_share, scope_home_win_share,
  p - scope_home_win_share AS difference, center - half AS ci_low, center + half AS ci_high,
  scope_home_win_share < center - half OR scope_home_win_share > center + half AS outside
FROM w"""

TEAM_ROLLING_XG = f"""WITH {_SIDES}
SELECT raw_id, competition, season, team_name, match_date, CAST(row_number() OVER o AS INTEGER) AS seq,
  avg(CAST(xg_for AS DOUBLE)) OVER w AS xg_for_avg, avg(CAST(xg_against AS DOUBLE)) OVER w AS xg_against_avg,
  avg(goals_for) OVER w AS goals_for_avg, avg(goals_against) OVER w AS goals_against_avg
FROM sidep
WINDOW o AS (PARTITION BY competition, season, team_name ORDER BY match_date, raw_id),
  w AS (o ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

# Poisson outcome sums over goal counts 0..60, exact to double precision for xG below about 20.
XG_EXPECTED_POINTS = f"""WITH {_SIDES},
s AS (
  SELECT row_number() OVER () AS sid, competition, season, team_name, points,
    CAST(xg_for AS DOUBLE) AS mf, CAST(xg_against AS DOUBLE) AS ma
  FROM sidep WHERE xg_for IS NOT NULL AND xg_against IS NOT NULL
),
k AS (SELECT range AS k FROM range(0, 61)),
pm AS (
  SELECT sid, k,
    CASE WHEN mf = 0 THEN CASE WHEN k = 0 THEN 1.0 ELSE 0.0 END ELSE exp(k * ln(mf) - mf - lgamma(k + 1)) END AS pf,
    CASE WHEN ma = 0 THEN CASE WHEN k = 0 THEN 1.0 ELSE 0.0 END ELSE exp(k * ln(ma) - ma - lgamma(k + 1)) END AS pa
  FROM s, k
),
cum AS (
  SELECT sid, k, pf, pa, coalesce(sum(pa) OVER (PARTITION BY sid ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING
    AND 1 PRECEDING), 0) AS below
  FROM pm
),
probs AS (SELECT sid, sum(pf * below) AS p_win, sum(pf * pa) AS p_draw FROM cum GROUP BY sid)
SELECT competition, season, team_name, CAST(count(*) AS INTEGER) AS matches, sum(3 * p_win + p_draw) AS xpts,
  CAST(sum(points) AS INTEGER) AS points, sum(points) - sum(3 * p_win + p_draw) AS xpts_diff
FROM s JOIN probs USING (sid)
GROUP BY competition, season, team_name"""

SEASON_DECIDERS = f"""WITH {_SIDES},
days AS (SELECT DISTINCT competition, season, match_date AS day FROM sidep),
states AS (
  SELECT competition, season, day, team_name,
    coalesce(sum(points) FILTER (WHERE match_date <= day), 0) AS points,
    coalesce(sum(points) FILTER (WHERE match_date <= day), 0) + 3 * count(*) FILTER (WHERE match_date > day) AS best
  FROM days JOIN sidep USING (competition, season) GROUP BY ALL
),
rivals AS (
  SELECT t.competition, t.season, t.day, t.team_name, t.points,
    count(*) FILTER (WHERE o.team_name <> t.team_name AND o.best >= t.points) AS chasing,
    count(*) FILTER (WHERE o.team_name <> t.team_name AND o.points > t.best) AS ahead
  FROM states t JOIN states o USING (competition, season, day) GROUP BY ALL
)
SELECT competition, season, team_name, CAST(arg_max(points, day) AS INTEGER) AS points,
  min(day) FILTER (WHERE chasing < 4) AS safe_date, min(day) FILTER (WHERE ahead >= 4) AS out_date
FROM rivals GROUP BY competition, season, team_name"""

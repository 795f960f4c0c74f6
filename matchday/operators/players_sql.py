"""DuckDB SQL over the raw tables that states what the player comparisons return."""

_LINES = """lines AS (
    SELECT max(id) AS raw_id, * EXCLUDE (id, scraped_at) FROM raw_player_stats GROUP BY ALL
)"""


def _percentile(value: str, name: str) -> str:
    peers = "p.competition = o.competition AND p.season = o.season AND p.position = o.position AND p.raw_id <> o.raw_id"
    return f"""(SELECT 100.0 * (count(*) FILTER (p.{value} < o.{value}) + 0.5 * count(*) FILTER (p.{value} = o.{value}))
        / nullif(count(p.{value}), 0) FROM rated p WHERE {peers} AND o.{value} IS NOT NULL) AS {name}"""


POSITION_BENCHMARKS = f"""
WITH {_LINES},
placed AS (
    SELECT DISTINCT l.* EXCLUDE (position), trim(part) AS position
    FROM lines l, unnest(string_split(l.position, ',')) AS parts(part)
    WHERE minutes_played >= 900 AND trim(part) <> ''
),
rated AS (
    SELECT *, goals::DOUBLE / minutes_played AS g, assists::DOUBLE / minutes_played AS a,
        shots::DOUBLE / minutes_played AS s, pass_accuracy::DOUBLE AS acc
    FROM placed
)
SELECT raw_id, competition, season, position, player_name, team,
    count(*) OVER (PARTITION BY competition, season, position) - 1 AS peers,
    {_percentile("g", "goals_pct")},
    {_percentile("a", "assists_pct")},
    {_percentile("s", "shots_pct")},
    {_percentile("acc", "pass_accuracy_pct")}
FROM rated o
"""

PLAYER_SEASON_CONSISTENCY = f"""
WITH {_LINES},
others AS (
    SELECT l.raw_id, count(o.raw_id) AS other_lines, sum(o.goals)::BIGINT AS other_goals, sum(o.minutes_played)::BIGINT AS other_minutes
    FROM lines l LEFT JOIN lines o
        ON o.player_name = l.player_name AND (o.competition <> l.competition OR o.season <> l.season)
    GROUP BY l.raw_id
),
keyed AS (
    SELECT raw_id, season, to_json(x) AS line
    FROM (SELECT raw_id, season, struct_pack(
        competition, match_url, team, player_name, position, minutes_played, goals, assists, shots, shots_on_target, passes_completed,
        passes_attempted, pass_accuracy, dribbles_completed, dribbles_attempted, yellow_cards, red_cards) AS x FROM lines)
),
same AS (
    SELECT l.raw_id, list_sort(list(DISTINCT o.season)) AS seasons
    FROM keyed l JOIN keyed o ON o.line = l.line AND o.season <> l.season
    GROUP BY l.raw_id
)
SELECT raw_id, competition, season, player_name, team, goals, minutes_played AS minutes, other_lines, other_goals, other_minutes,
    coalesce(seasons, []::VARCHAR[]) AS same_line_seasons
FROM lines JOIN others USING (raw_id) LEFT JOIN same USING (raw_id)
"""

"""Report jobs against their DuckDB SQL run in DuckDB."""

from __future__ import annotations

import pytest

from matchday.operators import reports_sql as RS
from matchday.plans import jobs
from tests.conftest import check_against_sql

NAMES = [
    "match_list",
    "result_distribution",
    "goals_per_round",
    "goal_averages",
    "scoreline_frequency",
    "biggest_wins",
    "referee_summary",
    "home_attendance",
    "results_by_weekday",
    "monthly_goals",
    "season_completeness",
    "head_to_head",
    "season_totals",
    "home_away_table",
    "all_time_table",
    "clean_sheets",
    "home_away_win_rates",
    "xg_performance",
    "team_form",
    "unbeaten_runs",
    "standings_by_round",
    "compare_teams",
    "season_top_teams",
    "season_over_season",
    "team_match_log",
    "venue_win_rate",
    "squad_stats_coverage",
    "top_scorers",
    "player_per90",
    "player_discipline",
    "player_multi_team",
    "player_goal_reconciliation",
    "referee_home_bias",
    "team_rolling_xg",
    "xg_expected_points",
]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_duckdb_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    assert check_against_sql(spark, folder, df, getattr(RS, name.upper()))

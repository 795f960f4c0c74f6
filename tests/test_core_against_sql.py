"""Warehouse and analytics jobs against their DuckDB SQL run in DuckDB."""

from __future__ import annotations

import pytest

from matchday.operators import analytics_sql as AS
from matchday.operators import warehouse_sql as WS
from matchday.plans import jobs
from tests.conftest import check_against_sql

CASES = {
    "raw_match_dedup": WS.RAW_MATCH_DEDUP,
    "dim_teams": WS.DIM_TEAMS,
    "dim_date": WS.DIM_DATE,
    "dim_players": WS.DIM_PLAYERS,
    "fact_matches": WS.FACT_MATCHES,
    "fact_team_stats": WS.FACT_TEAM_STATS,
    "fact_player_stats": WS.FACT_PLAYER_STATS,
    "fact_player_stats_by_identity": WS.FACT_PLAYER_STATS_BY_IDENTITY,
    "team_sides": AS.TEAM_SIDES,
    "team_performance": AS.TEAM_PERFORMANCE,
    "league_standings": AS.LEAGUE_STANDINGS,
    "win_factors": AS.WIN_FACTORS,
    "match_summary": AS.MATCH_SUMMARY,
    "team_season_stats": AS.TEAM_SEASON_STATS,
    "team_profile": AS.TEAM_PROFILE,
    "correlation_matrix": AS.CORRELATION_MATRIX,
    "metric_correlations": AS.METRIC_CORRELATIONS,
    "rank_correlations": AS.RANK_CORRELATIONS,
    "pooled_metric_correlations": AS.POOLED_METRIC_CORRELATIONS,
    "player_impact": AS.PLAYER_IMPACT,
    "player_impact_by_identity": AS.PLAYER_IMPACT_BY_IDENTITY,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    assert check_against_sql(spark, folder, df, CASES[name])

"""A four-team league with hand-derived results (made-up teams and players)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from matchday.operators import analytics as A
from matchday.operators import reports as R
from matchday.operators import warehouse as W
from matchday.sources.tables import RAW_MATCHES, RAW_PLAYER_STATS, RAW_TEAM_STATS

T0 = dt.datetime(2023, 7, 1)
SCOPE = ("Golden", "2023")


def _match(i, rnd, day, home, away, hg, ag, hx, ax):
    date = dt.date.fromisoformat(day) if day else None
    def dec(v):
        return None if v is None else D(str(v)).quantize(D("0.01"))

    url = f"https://fixtures.example.net/m/{i}"
    return (i, *SCOPE, rnd, date, home, away, hg, ag, dec(hx), dec(ax), "", 1000, "Ref", url, T0)


MATCHES = [
    _match(1, "1", "2023-04-15", "Alfa", "Bravo", 2, 1, 1.8, 0.9),
    _match(2, "1", "2023-04-16", "Céu", "Delta", 0, 0, None, None),
    _match(3, "2", "2023-04-22", "Bravo", "Céu", 3, 0, 2.4, 0.3),
    _match(4, "2", "2023-04-24", "Delta", "Alfa", 1, 2, 1.1, 1.4),
    _match(5, "10", "2023-06-07", "Alfa", "Céu", 1, 1, 0.7, 1.2),
    _match(6, "10", "2023-06-07", "Delta", "Bravo", 2, 0, 1.6, 0.5),
    _match(7, "11", "2023-06-11", "Bravo", "Alfa", None, None, None, None),
    _match(8, "11", None, "Céu", "Alfa", 4, 0, None, None),
]


def _team(i, team, possession, shots, sot, fouls, offsides):
    return (i, *SCOPE, None, team, None, D(str(possession)).quantize(D("0.01")), None, None, shots, sot, None, None,
            None, fouls, offsides, T0)


TEAMS = [
    _team(1, "Alfa", 55.5, 40, 17, 30, 5),
    _team(2, "Bravo", 48.0, 32, 9, 41, 5),
    _team(3, "Céu", 44.5, 0, 0, 38, 5),
    _team(4, "Delta", 52.0, 35, 12, None, 5),
]


def _player(i, name, team, pos, goals, assists, shots, sot, pa):
    acc = None if pa is None else D(str(pa)).quantize(D("0.01"))
    return (i, *SCOPE, None, team, name, pos, 900, goals, assists, shots, sot, None, None, acc, None, None, 0, 0, T0)


PLAYERS = [
    _player(1, "Ana", "Alfa", "FW", 3, 1, 8, 5, 80.5),
    _player(2, "Beto", "Bravo", "MF", 1, 2, 0, 0, None),
    _player(3, "Beto", "Delta", "MF", 2, 0, 4, 1, 70.0),
    _player(4, "Caio", "Céu", "GK", None, 0, None, None, 60.0),
    _player(5, "Duda", "Zeta", "DF", 1, 1, 2, 1, 75.0),
]


@pytest.fixture(scope="module")
def league(spark):
    raw = spark.createDataFrame(MATCHES, RAW_MATCHES)
    teams = spark.createDataFrame(TEAMS, RAW_TEAM_STATS)
    players = spark.createDataFrame(PLAYERS, RAW_PLAYER_STATS)
    matches = W.fact_matches(raw)
    facts = W.fact_team_stats(teams, raw, matches)
    return raw, teams, players, matches, facts


def test_row_counts(league):
    raw, teams, players, matches, facts = league
    assert W.dim_teams(raw).count() == 4
    assert W.dim_date(raw).count() == 6
    assert W.dim_players(players, raw).count() == 5
    assert matches.count() == 6
    assert W.fact_player_stats(players, raw).count() == 6
    assert W.fact_player_stats_by_identity(players, raw).count() == 4
    assert A.win_factors(matches, facts).count() == 12
    assert A.team_season_stats(matches, facts).count() == 0


def test_team_performance(league):
    raw, teams, players, matches, facts = league
    got = {
        r.team_name: (
            r.matches_played, r.wins, r.draws, r.losses, r.goals_scored, r.goals_conceded, r.goal_diff, r.points,
            r.win_rate, r.avg_xg_for, r.avg_xg_against,
        )
        for r in A.team_performance(matches, facts).collect()
    }
    assert got == {
        "Alfa": (3, 2, 1, 0, 5, 3, 2, 7, D("66.67"), D("1.30"), D("1.07")),
        "Delta": (3, 1, 1, 1, 3, 2, 1, 4, D("33.33"), D("1.35"), D("0.95")),
        "Bravo": (3, 1, 0, 2, 4, 4, 0, 3, D("33.33"), D("1.27"), D("1.23")),
        "Céu": (3, 0, 2, 1, 1, 4, -3, 2, D("0.00"), D("0.75"), D("1.55")),
    }


def test_shot_accuracy_rounds_half_up(league):
    facts = league[4]
    got = {r.team_name: r.shot_accuracy for r in facts.collect()}
    assert got == {"Alfa": D("42.50"), "Delta": D("34.29"), "Bravo": D("28.13"), "Céu": None}


def _impact(df):
    return {
        (r.player_name, r.team_name): (
            r.matches_played, r.goals, r.assists, r.avg_pass_accuracy, r.avg_shot_accuracy, r.impact_score
        )
        for r in df.collect()
    }


def test_player_impact_by_name(league):
    raw, teams, players, matches, facts = league
    got = _impact(A.player_impact(players, raw))
    assert got == {
        ("Ana", "Alfa"): (1, 3, 1, D("80.50"), D("62.50"), D("19.05")),
        ("Caio", "Céu"): (1, None, 0, D("60.00"), None, None),
        ("Beto", "Bravo"): (2, 3, 2, D("70.00"), D("25.00"), D("20.00")),
        ("Beto", "Delta"): (2, 3, 2, D("70.00"), D("25.00"), D("20.00")),
    }


def test_player_impact_by_identity(league):
    raw, teams, players, matches, facts = league
    got = _impact(A.player_impact_by_identity(players, raw))
    assert got == {
        ("Ana", "Alfa"): (1, 3, 1, D("80.50"), D("62.50"), D("19.05")),
        ("Caio", "Céu"): (1, None, 0, D("60.00"), None, None),
        ("Beto", "Bravo"): (1, 1, 2, None, None, D("7.00")),
        ("Beto", "Delta"): (1, 2, 0, D("70.00"), D("25.00"), D("13.00")),
    }


def test_unknown_team_player_has_null_team(league):
    raw, teams, players, matches, facts = league
    duda = [r for r in W.dim_players(players, raw).collect() if r.player_name == "Duda"]
    assert len(duda) == 1 and duda[0].team_name is None and duda[0].team_id is None


def test_date_dimension_sunday(league):
    raw = league[0]
    row = [r for r in W.dim_date(raw).collect() if r.full_date == dt.date(2023, 4, 16)][0]
    assert (row.day_of_week, row.is_weekend, row.quarter, row.day_name) == (0, True, 2, "Sunday   ")


def test_results_and_goal_means(league):
    matches = league[3]
    dist = {r.result: r.matches for r in R.result_distribution(matches).collect()}
    assert dist == {"HOME_WIN": 3, "DRAW": 2, "AWAY_WIN": 1}
    avg = R.goal_averages(matches).collect()[0]
    assert avg.avg_home_goals == pytest.approx(1.5)
    assert avg.avg_away_goals == pytest.approx(0.6667, abs=1e-4)
    assert avg.avg_total_goals == pytest.approx(2.1667, abs=1e-4)
    per_round = {r["round"]: r.avg_total_goals for r in R.goals_per_round(matches).collect()}
    assert per_round == {"1": 1.5, "10": 2.0, "2": 3.0}


def test_correlations_with_points(league):
    raw, teams, players, matches, facts = league
    profile = A.team_profile(A.team_performance(matches, facts), facts)
    got = {r.metric_name: (r.correlation_value, r.sample_size) for r in
           A.metric_correlations(A.correlation_matrix(profile)).collect()}
    assert got["goal_diff"] == (D("0.8571"), 4)
    assert got["possession"] == (D("0.9526"), 4)
    assert got["shot_accuracy"] == (D("0.9803"), 3)
    assert got["fouls"] == (D("-0.8973"), 3)
    assert got["offsides"] == (None, 4)

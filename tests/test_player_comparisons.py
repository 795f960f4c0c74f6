"""Player percentiles and season checks against DuckDB SQL that compares pairs of lines, and their laws."""

from collections import defaultdict

import pytest

from matchday.operators import players_sql
from matchday.operators.players import player_season_consistency, position_benchmarks
from matchday.plans import jobs
from tests.conftest import check_against_sql

LINE = "raw_id long, competition string, season string, player_name string, team string, position string, minutes_played int, goals int, assists int, shots int, pass_accuracy double"


@pytest.mark.parametrize("name", ["position_benchmarks", "player_season_consistency"])
def test_comparison_matches_duckdb_sql(spark, folder, name):
    assert check_against_sql(spark, folder, getattr(jobs, name)(spark, folder), getattr(players_sql, name.upper()))


def test_percentiles_average_fifty(spark, folder):
    groups = defaultdict(list)
    for r in jobs.position_benchmarks(spark, folder).collect():
        for c in ("goals_pct", "assists_pct", "shots_pct", "pass_accuracy_pct"):
            if r[c] is not None:
                groups[r.competition, r.season, r.position, c].append(r[c])
    assert groups
    for values in groups.values():
        assert sum(values) / len(values) == pytest.approx(50)


def test_percentiles_of_a_small_season(spark):
    # Made-up lines: a tie, a player of two positions, one without shots, one with too few minutes.
    rows = [
        (1, "L", "2020", "a", "X", "MF", 900, 9, 0, None, 80.0),
        (2, "L", "2020", "b", "X", "MF, DF,MF", 1800, 18, 1, 4, None),
        (3, "L", "2020", "c", "Y", "MF", 1000, 0, 2, None, 90.0),
        (4, "L", "2020", "d", "Y", "MF", 899, 99, 9, 9, 99.0),
        (5, "L", "2020", "e", "Y", " ,", 2000, 1, 1, 1, 70.0),
        (6, "L", "2020", "f", "Y", None, 2000, 1, 1, 1, 70.0),
    ]
    found = {(r.raw_id, r.position): tuple(r)[6:] for r in position_benchmarks(spark.createDataFrame(rows, LINE)).collect()}
    assert found == {
        (1, "MF"): (2, 75.0, 0.0, None, 0.0),
        (2, "MF"): (2, 75.0, 50.0, None, None),
        (3, "MF"): (2, 0.0, 100.0, None, 100.0),
        (2, "DF"): (0, None, None, None, None),
    }
    with pytest.raises(ValueError):
        position_benchmarks(spark.createDataFrame(rows, LINE), 0)


def test_lines_repeated_in_other_seasons_name_each_other(spark):
    # Made-up lines: one repeated in three seasons, one of a namesake, one player with a single line.
    rows = [(i, "L", s, "a", "X", None, 90, None, 1, 1, None) for i, s in enumerate(("2021", "2019", "2020"))]
    rows += [(7, "M", "2020", "a", "Z", "GK", None, 2, 1, 1, None), (8, "L", "2020", "b", "X", None, 90, None, 1, 1, None)]
    found = {r.raw_id: tuple(r)[7:] for r in player_season_consistency(spark.createDataFrame(rows, LINE)).collect()}
    assert found == {
        0: (3, 2, 180, ["2019", "2020"]),
        1: (3, 2, 180, ["2020", "2021"]),
        2: (3, 2, 180, ["2019", "2021"]),
        7: (3, None, 270, []),
        8: (0, None, None, []),
    }

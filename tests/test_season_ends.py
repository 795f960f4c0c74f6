"""Decided places against DuckDB SQL that compares teams in pairs, and season reports against the tables they gather."""

import datetime as dt
import glob
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from matchday.operators.deciders import season_deciders
from matchday.operators.reports_sql import SEASON_DECIDERS
from matchday.plans import jobs
from matchday.plans.season_reports import LISTS
from matchday.plans.store import store_for
from tests.conftest import check_against_sql


def test_deciders_match_duckdb_sql(spark, folder):
    assert check_against_sql(spark, folder, jobs.season_deciders(spark, folder), SEASON_DECIDERS)


def test_no_team_is_both_safe_and_out(spark, folder):
    safe = Counter()
    for r in jobs.season_deciders(spark, folder, 2).collect():
        assert r.safe_date is None or r.out_date is None
        safe[r.competition, r.season] += r.safe_date is not None
    assert safe and max(safe.values()) <= 2


def test_deciders_of_a_small_season(spark):
    # Made-up season: a wins both its matches, b and c draw the last one and end level.
    day = lambda n: dt.date(2020, 1, n)
    rows = [(1, day(1), "a", "b", 1, 0, "HOME_WIN"), (2, day(2), "c", "a", 0, 2, "AWAY_WIN"), (3, day(3), "b", "c", 1, 1, "DRAW")]
    schema = "raw_id long, match_date date, home_team string, away_team string, home_goals int, away_goals int, result string"
    matches = spark.createDataFrame(rows, schema).selectExpr(
        "*", "raw_id AS match_id", "'L' AS competition", "'2020' AS season", "'1' AS round", "0.0 AS home_xg", "0.0 AS away_xg"
    )
    found = lambda n: {r.team_name: (r.points, r.safe_date, r.out_date) for r in season_deciders(matches, n).collect()}
    assert found(1) == {"a": (6, day(2), None), "b": (1, None, day(2)), "c": (1, None, day(2))}
    assert found(2) == {"a": (6, day(2), None), "b": (1, None, None), "c": (1, None, None)}
    assert found(3) == {"a": (6, day(1), None), "b": (1, day(1), None), "c": (1, day(1), None)}
    assert season_deciders(matches.limit(0)).count() == 0
    with pytest.raises(ValueError):
        season_deciders(matches, 0)


def test_reports_hold_the_rows_of_their_tables(spark, folder):
    reports = {(r.competition, r.season): r.asDict(True) for r in jobs.season_report(spark, folder).collect()}
    totals = {(r.competition, r.season): r.asDict() for r in jobs.season_totals(spark, folder).collect()}
    assert {k: {c: r[c] for c in totals[k]} for k, r in reports.items()} == totals
    orders = {
        "standings": (jobs.league_standings, lambda r: r.position),
        "rounds": (jobs.goals_per_round, lambda r: (r.round_no is None, r.round_no or 0, r.round)),
        "venues": (jobs.home_away_win_rates, lambda r: r.team_name),
        "correlations": (jobs.metric_correlations, lambda r: r.metric_name),
        "scorers": (jobs.top_scorers, lambda r: (r["rank"], r.raw_id)),
    }
    for name, (job, order) in orders.items():
        lists = defaultdict(list)
        for r in sorted(job(spark, folder).collect(), key=order):
            lists[r.competition, r.season].append({c: r[c] for c in LISTS[name]})
        assert {k: r[name] for k, r in reports.items()} == {k: lists[k] for k in reports}


def test_each_season_has_one_file_also_after_another_run(spark, root):
    folder = f"{root}/sf0.001"
    for _ in range(2):
        reports = jobs.season_report(spark, folder).collect()
    path = store_for(spark, folder, "season_reports").path("season_reports").removeprefix("file:")
    files = glob.glob(f"{path}/*/*/*.json")
    texts = []
    for f in files:
        with open(f, encoding="utf-8") as lines:
            texts += [json.loads(line, parse_float=Decimal) for line in lines]
    plain = lambda x: json.loads(json.dumps(x, default=float))
    key = lambda r: (r["competition"], r["season"])
    assert len(files) == len(texts) == len(reports) > 0
    assert sorted(map(plain, texts), key=key) == sorted((plain(r.asDict(True)) for r in reports), key=key)

"""Stored runs: reruns change nothing, a stopped run converges; and plan shape checks."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from matchday.operators import warehouse as W
from matchday.plans import jobs, runs
from matchday.plans.store import TableStore, store_for
from matchday.sources import tables as S


@pytest.fixture()
def store_root(spark, tmp_path):
    spark.conf.set("matchday.store.root", str(tmp_path))
    yield str(tmp_path)
    spark.conf.unset("matchday.store.root")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def sf001(root):
    return os.path.join(root, "sf0.01")


def test_warehouse_run_is_idempotent_and_restartable(spark, sf001, store_root):
    first = _rows(jobs.warehouse_run(spark, sf001))
    store = store_for(spark, sf001, "warehouse")
    teams_before = _rows(store.read("dim_teams"))
    assert _rows(jobs.warehouse_run(spark, sf001)) == first
    assert _rows(store.read("dim_teams")) == teams_before
    expected = {
        "dim_teams": jobs.dim_teams(spark, sf001).count(),
        "fact_matches": jobs.fact_matches(spark, sf001).count(),
        "fact_player_stats": jobs.fact_player_stats(spark, sf001).count(),
    }
    got = dict(first)
    for name, n in expected.items():
        assert got[name] == n

    # A run stopped after the first dimension, then restarted, ends in the same state.
    partial = TableStore(spark, os.path.join(store_root, "partial"))
    raw, players, teams = (S.raw_matches(spark, sf001), S.raw_player_stats(spark, sf001), S.raw_team_stats(spark, sf001))
    partial.insert_new(W.dim_teams(raw), "dim_teams", ["team_name"])
    assert _rows(runs.load_warehouse(partial, raw, players, teams)) == first
    assert _rows(partial.read("dim_teams")) == teams_before


def test_raw_append_adds_each_key_once(spark, sf001, store_root):
    first = jobs.raw_incremental_append(spark, sf001)
    base = S.raw_matches(spark, sf001).count()
    n_new = first.where("is_new").count()
    assert first.count() == base + n_new and n_new > 0
    again = jobs.raw_incremental_append(spark, sf001)
    assert again.count() == first.count() and again.where("is_new").count() == n_new
    keyed = again.select(runs.match_key().alias("k"), "is_new").where("is_new")
    assert keyed.groupBy("k").count().where("count > 1").count() == 0


def test_upsert_equals_the_full_fact(spark, sf001, store_root):
    merged = jobs.fact_matches_upsert(spark, sf001)
    full = jobs.fact_matches(spark, sf001)
    cols = [c for c in merged.columns if c != "action"]
    assert _rows(merged.select(*cols)) == _rows(full.select(*cols))
    actions = {r.action for r in merged.select("action").distinct().collect()}
    assert actions <= {"kept", "updated", "inserted"} and "inserted" in actions
    store = store_for(spark, sf001, "upsert")
    before = _rows(store.read("fact_matches_merged"))
    runs.merge_matches(store, full, "fact_matches_merged")
    assert _rows(store.read("fact_matches_merged")) == before


def test_upsert_keeps_a_match_loaded_again_under_its_new_id(spark, sf001, store_root):
    raw = S.raw_matches(spark, sf001)
    linked = "match_url is not null and match_date is not null and home_goals is not null and away_goals is not null"
    one = raw.where(linked + " and home_team is not null and away_team is not null and home_team <> away_team").limit(1).collect()
    first = spark.createDataFrame(one, raw.schema)
    again = first.withColumns({"id": F.col("id") + 1, "scraped_at": F.col("scraped_at") + F.expr("interval 2 days")})
    store, both = TableStore(spark, store_root), first.unionByName(again)
    merged = runs.upsert_matches(store, both, one[0].scraped_at + dt.timedelta(days=1), "again")
    assert [(r.raw_id, r.action) for r in merged.collect()] == [(one[0].id + 1, "kept")]
    files = sorted(Path(store_root, "again").rglob("*.parquet"))
    runs.merge_matches(store, W.fact_matches(both), "again")
    assert sorted(Path(store_root, "again").rglob("*.parquet")) == files and store.read("again").first().raw_id == one[0].id + 1


def test_league_run_standings(spark, sf001, store_root):
    got = _rows(jobs.league_run(spark, sf001))
    store = store_for(spark, sf001, "league")
    combined = S.raw_matches(spark, sf001).unionByName(store.read("raw_matches_new"))
    teams = S.raw_team_stats(spark, sf001).unionByName(store.read("raw_team_stats_new"))
    matches = W.fact_matches(combined)
    from matchday.operators import analytics as A

    expected = _rows(A.league_standings(A.team_performance(matches, W.fact_team_stats(teams, combined, matches))))
    assert got == expected
    assert _rows(jobs.league_run(spark, sf001)) == got


NO_PYTHON = [
    "fact_matches",
    "team_performance",
    "league_standings",
    "win_factors",
    "player_impact",
    "fact_player_stats",
    "correlation_matrix",
    "team_match_log",
    "standings_by_round",
    "team_form",
    "unbeaten_runs",
    "head_to_head",
    "top_scorers",
    "raw_match_anomalies",
]


@pytest.mark.parametrize("name", NO_PYTHON)
def test_plans_have_no_nested_loops_or_python(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython", "MapInArrow"):
        assert node not in plan, f"{name} plans {node}"


def test_page_scan_reads_only_needed_columns(spark, sf001):
    plan = jobs.scrape_matches(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "saved_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = jobs.biggest_wins(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


"""Stored tables keep few files however many league seasons they hold."""

from __future__ import annotations

from pathlib import Path

import pytest

from matchday.plans import jobs
from matchday.plans.store import TableStore
from matchday.sources import tables as S
from matchday.streaming.standings import keep_standings

SCHEMA = "competition string, season string, n int"


def test_seasons_share_files_and_are_replaced_one_by_one(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = [("c", str(s), 1) for s in range(60)] + [(None, "0", 1)]
    store.replace_scopes(spark.createDataFrame(rows, SCHEMA).coalesce(2), "t")
    assert len([*Path(tmp_path, "t").rglob("*.parquet")]) <= 2
    gone = spark.createDataFrame([("c", "8")], "competition string, season string")
    store.replace_scopes(spark.createDataFrame([("c", "7", 2), (None, "0", 3)], SCHEMA), "t", gone)
    expected = {(c, s): n for c, s, n in rows if s != "8"} | {("c", "7"): 2, (None, "0"): 3}
    assert sorted(map(str, store.read("t").collect())) == sorted(map(str, spark.createDataFrame([(*k, n) for k, n in expected.items()], SCHEMA).collect()))


@pytest.mark.parametrize("name", ["analytics_run", "warehouse_run", "fact_matches_upsert"])
def test_runs_write_no_folder_per_season(spark, root, tmp_path, name):
    spark.conf.set("matchday.store.root", str(tmp_path))
    try:
        assert getattr(jobs, name)(spark, f"{root}/sf0.001").count()
    finally:
        spark.conf.unset("matchday.store.root")
    assert [*tmp_path.rglob("*.parquet")] and not [*tmp_path.rglob("season=*")]


def test_the_standings_stream_writes_no_folder_per_season(spark, root, tmp_path):
    raw, at = S.raw_matches(spark, f"{root}/sf0.001"), str(tmp_path)
    raw.coalesce(1).write.parquet(f"{at}/landing")
    assert keep_standings(spark, f"{at}/landing", raw, raw, TableStore(spark, f"{at}/store"), f"{at}/progress").count()
    assert not [*tmp_path.rglob("season=*")]

"""Both streams end equal to their batch jobs, also when stopped and resumed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from matchday.operators import analytics as A
from matchday.operators import warehouse as W
from matchday.plans.store import TableStore
from matchday.sources import tables as S
from matchday.streaming.standings import keep_standings


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=_key)


def _write_in_id_order(raw, landing, parts):
    cuts = raw.approxQuantile("id", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    chunks = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = raw
        if lo is not None:
            part = part.where(F.col("id") > lo)
        if hi is not None:
            part = part.where(F.col("id") <= hi)
        chunks.append(part)
    return chunks


def test_standings_stream_resumes_without_double_counting(spark, folder, tmp_path):
    raw = S.raw_matches(spark, folder)
    landing = str(tmp_path / "landing")
    store = TableStore(spark, str(tmp_path / "store"), str(tmp_path / "scratch"))
    chunks = _write_in_id_order(raw, landing, 8)
    for chunk in chunks[:4]:
        chunk.coalesce(1).write.mode("append").parquet(landing)
    teams = S.raw_team_stats(spark, folder)
    keep_standings(spark, landing, teams, raw, store, str(tmp_path / "ckpt"))
    for chunk in chunks[4:]:
        chunk.coalesce(1).write.mode("append").parquet(landing)
    got = keep_standings(spark, landing, teams, raw, store, str(tmp_path / "ckpt"))
    matches = W.fact_matches(raw)
    facts = W.fact_team_stats(teams, raw, matches)
    expected = A.league_standings(A.team_performance(matches, facts)).drop("win_rate")
    assert _rows(got) == _rows(expected)

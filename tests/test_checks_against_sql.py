"""Cleaning, constraint and stored-run jobs against their DuckDB SQL in DuckDB."""

from __future__ import annotations

import pytest

from matchday.operators import cleaning_sql as CS
from matchday.plans import jobs
from tests.conftest import check_against_sql

CASES = ["raw_match_anomalies", "warehouse_constraints", "warehouse_run", "analytics_run", "fact_matches_upsert"]


@pytest.mark.parametrize("name", CASES)
def test_job_matches_duckdb_sql(spark, folder, name, tmp_path):
    spark.conf.set("matchday.store.root", str(tmp_path))
    try:
        df = getattr(jobs, name)(spark, folder)
        assert check_against_sql(spark, folder, df, getattr(CS, name.upper()))
    finally:
        spark.conf.unset("matchday.store.root")


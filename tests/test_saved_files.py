"""Loads of saved files: replacement, reruns and stops; and table versions that survive a stopped write."""

import datetime as dt
import os
import uuid

import pytest
from matchday.plans.saved_files import load_saved_files
from matchday.plans.store import TableStore
from matchday.sources.pages import read_pages

AT = dt.datetime(2024, 1, 1)


def load(spark, root):
    report = load_saved_files(TableStore(spark, str(root / "store")), read_pages(spark, str(root / "saved"), {"série_a": "Série A"}), AT)
    return {r.folder: (r.files, r.match_rows, r.match_rejects, r.player_rows, r.team_rows) for r in report.collect()}


def stored(spark, root, name="raw_matches"):
    return sorted(map(str, TableStore(spark, str(root / "store")).read(name).collect()))


def test_a_failed_replacement_leaves_the_old_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace(spark.range(3), "numbers")
    with pytest.raises(Exception):
        store.replace(spark.range(100).selectExpr("CASE WHEN id > 50 THEN raise_error('stop') ELSE id END AS id"), "numbers")
    assert sorted(r.id for r in store.read("numbers").collect()) == [0, 1, 2]
    store.replace(store.read("numbers").where("id > 0"), "numbers")  # may read the table that it replaces
    assert sorted(r.id for r in store.read("numbers").collect()) == [1, 2] and len(store.versions("numbers")) == 2

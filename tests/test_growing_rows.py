"""Jobs whose rows multiply on the way keep their shuffles and tasks small."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from matchday.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_seasons_played_out_are_not_shuffled(spark, root):
    dealt = [x for x in _plan(jobs.season_projection(spark, f"{root}/sf0.001")).splitlines() if "Exchange hashpartitioning" in x]
    assert dealt and not [x for x in dealt if "played#" in x]


def test_days_of_a_season_are_listed_in_spread_tasks(spark, root):
    assert "REPARTITION_BY_NUM" in _plan(jobs.season_deciders(spark, f"{root}/sf0.001"))

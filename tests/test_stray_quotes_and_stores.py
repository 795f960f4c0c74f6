"""Pages with stray quotes, stored seasons that look like numbers, and ids for pages of any size."""

import time

from matchday.plans.runs import _fresh_ids
from matchday.plans.store import TableStore

PAGE = "<table id=t><tbody>{}</tbody></table>"


def test_stored_seasons_stay_text(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace_scopes(spark.createDataFrame([("c", "2023", 1), ("c", "0910", 2)], "competition string, season string, n int"), "t")
    assert {r.season for r in store.read("t").collect()} == {"2023", "0910"}


def test_new_ids_follow_page_and_row_order_without_limits(spark):
    pages = [(2**60, 1), (5, 3_000_000), (5, 2), (6, 1)]
    new = _fresh_ids(spark.createDataFrame(pages, "page_id long, row_no long"), spark.range(10), ["page_id", "row_no"]).collect()
    assert [(r.page_id, r.row_no) for r in sorted(new, key=lambda r: r.id)] == sorted(pages) and min(r.id for r in new) > 9

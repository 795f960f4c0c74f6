"""Load saved HTML files into the three raw tables, folder by folder, end to end.

A folder holds the files of one league season or of one group of it.  All its
rows carry the folder's state, a key of its files and their contents, and the
table ``loaded_folders`` names the state of each folder that counts.  A load
reads only folders whose state is not the one named there, appends their rows
under the new state and then moves all folders to it at once.  So a file that is
saved again replaces what it gave before, a second load finds nothing to do, and a load
that stopped anywhere is completed by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import surrogate_key
from matchday.operators import scrape as P
from matchday.plans.store import TableStore
from matchday.session import few_pages_at_once
from matchday.sources.tables import RAW_MATCHES, RAW_PLAYER_STATS, RAW_TEAM_STATS

#: Tables that a load fills, and the count of each in the report.
LOADED = {"raw_matches": "match_rows", "match_rejects": "match_rejects", "raw_player_stats": "player_rows", "raw_team_stats": "team_rows"}


def _folder_of(source: str = "source"):
    return F.regexp_replace(source, "/[^/]*$", "")


def folder_states(pages: DataFrame) -> DataFrame:
    """``folder``, ``files`` (distinct sources) and ``state`` of every folder of ``pages``."""
    file = F.concat_ws("\x1f", "source", F.sha2("html", 256))
    return pages.groupBy(_folder_of().alias("folder")).agg(
        F.count_distinct("source").alias("files"), surrogate_key(F.array_join(F.array_sort(F.collect_set(file)), "\x1e")).alias("state")
    )


def scraped_tables(store: TableStore, pages: DataFrame, loaded_at: dt.datetime) -> dict[str, DataFrame]:
    """Rows of the four tables from ``pages``, which carry their ``folder`` and ``state``; every row has an id of its own."""
    stamp = F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz")
    names = pages.select("page_id", "folder", "state")
    valid, rejects = P.split_fixtures(store.stage(P.typed_fixture_rows(pages), "fixtures"))
    tables = {}
    for name, rows, schema in (("raw_matches", valid, RAW_MATCHES), ("raw_player_stats", P.scrape_player_stats(pages), RAW_PLAYER_STATS)):
        rows = rows.join(names, "page_id").withColumn("id", surrogate_key(F.lit(name), "state", "page_id", "row_no"))
        tables[name] = rows.withColumn("scraped_at", stamp).select(*(F.col(f.name).cast(f.dataType) for f in schema.fields), "folder", "state")
    teams = P.scrape_team_stats(pages).join(names.select("folder", "state").distinct(), "folder")
    teams = teams.withColumns({"id": surrogate_key(F.lit("raw_team_stats"), "state", "folder", "team"), "scraped_at": stamp})
    tables["raw_team_stats"] = teams.select(*(F.col(f.name).cast(f.dataType) for f in RAW_TEAM_STATS.fields), "folder", "state")
    rejects = rejects.join(names, "page_id").withColumn("id", surrogate_key(F.lit("match_rejects"), "state", "page_id", "row_no"))
    tables["match_rejects"] = rejects.select("id", "source", "row_no", "reasons", "folder", "state")
    return tables


def load_saved_files(store: TableStore, pages: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Bring the raw tables in line with the files in ``pages`` (as ``read_pages`` gives them); report each folder's rows.

    Folders that are no longer among ``pages`` keep their rows.
    """
    states = store.stage(folder_states(pages), "folder_states")
    known = store.read("loaded_folders", like=states)
    changed = states.join(known.select("folder", "state"), ["folder", "state"], "left_anti")
    changed = store.stage(changed.select("folder", "state"), "changed_folders")
    if not changed.isEmpty():
        found = pages.withColumn("folder", _folder_of()).join(changed, "folder")
        with few_pages_at_once(store.spark):
            for name, rows in scraped_tables(store, store.stage(found, "changed_pages"), loaded_at).items():
                # Rows of this state exist already if an earlier load stopped after writing them.
                old = store.read(name, like=rows).join(changed.select("state"), "state", "left_semi").select("id")
                store.insert_new(rows.join(old, "id", "left_anti"), name, ["id"])
        store.replace(known.join(changed, "folder", "left_anti").unionByName(states.join(changed, ["folder", "state"], "left_semi")), "loaded_folders")
    folders = store.read("loaded_folders", like=states)
    for name in LOADED:
        drop_replaced(store, name, folders)
    return folder_report(store, folders)


def drop_replaced(store: TableStore, name: str, folders: DataFrame) -> None:
    """Write a table anew without the rows of replaced files, if it holds any."""
    if store.exists(name):
        rows = store.read(name)
        if not rows.join(folders, ["folder", "state"], "left_anti").isEmpty():
            store.replace(rows.join(folders.select("folder", "state"), ["folder", "state"], "left_semi"), name)


def folder_report(store: TableStore, folders: DataFrame) -> DataFrame:
    """Files of each loaded folder and its rows in every table."""
    report = folders.select("folder", "files")
    for name, count in LOADED.items():
        if store.exists(name):
            report = report.join(store.read(name).groupBy("folder").agg(F.count("*").alias(count)), "folder", "left")
        else:
            report = report.withColumn(count, F.lit(0).cast("long"))
    return report.select("folder", "files", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("match_rows", "match_rejects", "player_rows", "team_rows")))

"""Stored, re-runnable loads: pages to raw, raw to warehouse, warehouse to analytics.

Each run writes its layer into a ``TableStore`` and reads it back for the next
layer, so the HTML is parsed once per run and every layer is a stored table
other jobs can read.  Writes are idempotent (see ``TableStore``): dimensions
and raw appends insert only new keys, facts and analytics replace the scopes
they computed.  A second run over the same input therefore changes nothing,
and a run stopped midway converges when it is started again.

Raw appends keep the given raw tables as they are and store the appended rows
beside them; "the raw table after the load" is the union of the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday import SCOPE
from matchday.functions import key_text
from matchday.operators import analytics as A
from matchday.operators import scrape as P
from matchday.operators import warehouse as W
from matchday.plans.store import TableStore, in_scopes, sized
from matchday.session import few_pages_at_once
from matchday.sources.tables import RAW_MATCHES, RAW_PLAYER_STATS, RAW_TEAM_STATS

WAREHOUSE_TABLES = ["dim_teams", "dim_players", "dim_date", "fact_matches", "fact_player_stats", "fact_team_stats"]
ANALYTICS_TABLES = ["team_performance", "win_factors", "player_impact", "metric_correlations"]

MATCH_KEY_VALUES = (
    "competition",
    "season",
    "round",
    "match_date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "home_xg",
    "away_xg",
    "venue",
    "attendance",
    "referee",
)


def match_key():
    """Identity of a raw match row: its report link in its scope, else all its values."""
    return F.when(
        F.col("match_url").isNotNull(), key_text(F.lit("url"), "competition", "season", "match_url")
    ).otherwise(key_text(F.lit("values"), *MATCH_KEY_VALUES))


def player_key():
    return key_text("competition", "season", "team", "player_name", "position")


def team_season_key():
    return key_text("competition", "season", "team")


# Warehouse and analytics -----------------------------------------------------


def load_warehouse(store: TableStore, raw_matches: DataFrame, raw_players: DataFrame, raw_teams: DataFrame):
    """Write the six warehouse tables in dependency order and return their sizes.

    Teams and dates first, then players, then the three facts.  Dimensions
    insert only new natural keys; facts replace the scopes they hold.
    """
    store.insert_new(W.dim_teams(raw_matches), "dim_teams", ["team_name"])
    store.insert_new(W.dim_date(raw_matches), "dim_date", ["full_date"])
    store.insert_new(W.dim_players(raw_players, raw_matches), "dim_players", ["player_name", "team_name", "position"])
    store.replace_scopes(W.fact_matches(raw_matches), "fact_matches")
    matches = store.read("fact_matches")
    store.replace_scopes(W.fact_player_stats(raw_players, raw_matches), "fact_player_stats")
    store.replace_scopes(W.fact_team_stats(raw_teams, raw_matches, matches), "fact_team_stats")
    return sized(store, WAREHOUSE_TABLES)


def load_analytics(store: TableStore, raw_players: DataFrame, raw_matches: DataFrame):
    """Write the four analytics tables from the stored warehouse; return their sizes."""
    matches = store.read("fact_matches")
    team_facts = store.read("fact_team_stats")
    performance = A.team_performance(matches, team_facts)
    store.replace_scopes(performance, "team_performance")
    store.replace_scopes(A.win_factors(matches, team_facts), "win_factors")
    store.replace(A.player_impact(raw_players, raw_matches), "player_impact")
    profile = A.team_profile(store.read("team_performance"), team_facts)
    store.replace_scopes(A.metric_correlations(A.correlation_matrix(profile)), "metric_correlations")
    return sized(store, ANALYTICS_TABLES)


# Raw appends ----------------------------------------------------------------


def _fresh_ids(rows: DataFrame, existing_ids: DataFrame, order_cols: list[str]) -> DataFrame:
    """Ids above every existing id, increasing in ``order_cols`` order.

    Only the current maximum id (one number) reaches the driver.  Ids have
    gaps, so pages may have any number of rows and page ids any size.
    """
    top = existing_ids.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top")).first()["top"]
    return rows.orderBy(*order_cols).withColumn("id", F.lit(int(top)).cast("bigint") + 1 + F.monotonically_increasing_id())


def _new_rows(store: TableStore, scraped: DataFrame, current: DataFrame, key, order_cols: list[str], name: str) -> DataFrame:
    """First scraped row of each key that no row of ``current`` has, computed once into a staged table."""
    first = (
        scraped.withColumn("_key", key)
        .groupBy("_key")
        .agg(F.min_by(F.struct(*scraped.columns), F.struct(*order_cols)).alias("r"))
        .select("_key", "r.*")
    )
    # Keys carry the scope, so only existing rows of the scraped scopes can clash.
    scopes = scraped.select(*SCOPE).distinct()
    known = current.join(scopes, list(SCOPE), "left_semi").select(key.alias("_key"))
    return store.stage(first.join(known, "_key", "left_anti").drop("_key"), name)


def append_matches(
    store: TableStore, raw_matches: DataFrame, scraped: DataFrame, loaded_at: dt.datetime, name: str = "raw_matches_new"
) -> DataFrame:
    """Append scraped match rows whose key is new; return the whole table after the append.

    New rows are taken in (page_id, row_no) order and the first row of each
    key wins; a key already stored (in the given table or an earlier append)
    is skipped.  The result carries ``is_new`` for appended rows.
    """
    appended = store.read(name, like=_raw_match_shape(raw_matches))
    current = raw_matches.unionByName(appended)
    new = _new_rows(store, scraped, current, match_key(), ["page_id", "row_no"], name)
    if not new.isEmpty():
        with_ids = _fresh_ids(new, current.select("id"), ["page_id", "row_no"]).withColumn(
            "scraped_at", F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz")
        )
        rows = with_ids.select(*[F.col(f.name).cast(f.dataType) for f in RAW_MATCHES.fields])
        rows.write.mode("append").parquet(store.location(name))
    return raw_matches.withColumn("is_new", F.lit(False)).unionByName(
        store.read(name, like=_raw_match_shape(raw_matches)).withColumn("is_new", F.lit(True))
    )


def _raw_match_shape(raw_matches: DataFrame) -> DataFrame:
    return raw_matches.select(*[F.col(f.name).cast(f.dataType) for f in RAW_MATCHES.fields])


def append_keyed(
    store: TableStore,
    base: DataFrame,
    scraped: DataFrame,
    key,
    order_cols: list[str],
    schema,
    loaded_at: dt.datetime,
    name: str,
    existing=None,
) -> DataFrame:
    """Append scraped rows whose ``key`` is new to the raw table ``base``; return base and appends.

    ``existing`` optionally restricts which stored rows count when deciding
    whether a key is new (for team stats: season rows only).
    """
    shape = base.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    appended = store.read(name, like=shape)
    current = shape.unionByName(appended)
    if existing is not None:
        current = current.where(existing)
    new = _new_rows(store, scraped, current, key, order_cols, name)
    if not new.isEmpty():
        rows = new.withColumn("scraped_at", F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz"))
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        rows.write.mode("append").parquet(store.location(name))
    return shape.unionByName(store.read(name, like=shape))


def stage_fixtures(store: TableStore, pages: DataFrame) -> DataFrame:
    """Parse the fixture pages once into a staged table of typed rows with reasons."""
    with few_pages_at_once(store.spark):
        return store.stage(P.typed_fixture_rows(pages), "fixtures")


def scrape_into_raw(
    store: TableStore,
    pages: DataFrame,
    raw_matches: DataFrame,
    raw_players: DataFrame,
    raw_teams: DataFrame,
    loaded_at: dt.datetime,
):
    """Scrape all pages into the raw tables: matches, then players, then team stats.

    Returns (matches after append, players after append, team stats after
    append, report) where the report counts saved and rejected rows.
    """
    typed = stage_fixtures(store, pages)
    valid, rejects = P.split_fixtures(typed)
    store.insert_new(rejects, "match_rejects", ["page_id", "row_no"])
    matches_after = append_matches(store, raw_matches, valid, loaded_at)

    with few_pages_at_once(store.spark):
        players = store.stage(P.scrape_player_stats(pages), "players")
    new_id = F.xxhash64("page_id", "row_no")
    players_after = append_keyed(
        store,
        raw_players,
        players.withColumn("id", new_id),
        player_key(),
        ["page_id", "row_no"],
        RAW_PLAYER_STATS,
        loaded_at,
        "raw_player_stats_new",
    )

    with few_pages_at_once(store.spark):
        teams = store.stage(P.scrape_team_stats(pages), "teams")
    teams_after = append_keyed(
        store,
        raw_teams,
        teams.withColumn("id", F.xxhash64("folder", "team")),
        team_season_key(),
        ["folder", "team"],
        RAW_TEAM_STATS,
        loaded_at,
        "raw_team_stats_new",
        existing=F.col("match_url").isNull(),
    )
    spark = pages.sparkSession
    counts = [
        ("matches", valid.count(), rejects.count()),
        ("player_stats", players.count(), 0),
        ("team_stats", teams.count(), 0),
    ]
    report = spark.createDataFrame(counts, "table_name string, rows_saved bigint, rows_rejected bigint")
    return matches_after.drop("is_new"), players_after, teams_after, report


def run_league(
    store: TableStore,
    pages: DataFrame,
    raw_matches: DataFrame,
    raw_players: DataFrame,
    raw_teams: DataFrame,
    loaded_at: dt.datetime,
) -> DataFrame:
    """Pages to standings: scrape and append raw rows, rebuild warehouse and analytics."""
    matches, players, teams, _ = scrape_into_raw(store, pages, raw_matches, raw_players, raw_teams, loaded_at)
    load_warehouse(store, matches, players, teams)
    load_analytics(store, players, matches)
    return A.league_standings(store.read("team_performance"))


def upsert_matches(store: TableStore, raw_matches: DataFrame, cut: dt.datetime, name: str = "fact_matches_merged"):
    """Store the match fact of loads before ``cut``, then merge the later loads in.

    The base is stored first (replacing the table).  The merge then compares
    the match fact over all loads with the stored rows by identity: (scope,
    match_url), or the raw id without a link.  A row is ``kept`` when the base
    held its identity with the same values, ``updated`` when with other
    values, ``inserted`` when not at all; base rows that no longer qualify are
    deleted.  Only scopes with a change are replaced, and a second merge of
    the same rows writes nothing.
    """
    cut_lit = F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")
    base = W.fact_matches(raw_matches.where(F.col("scraped_at") < cut_lit))
    store.replace(base.withColumn("action", F.lit(None).cast("string")), name)
    # Matches are identified within their scope, so only scopes with later loads can change.
    touched = raw_matches.where(F.col("scraped_at") >= cut_lit).select(*SCOPE).distinct()
    merged = W.fact_matches(raw_matches.join(touched, list(SCOPE), "left_semi"))
    merge_matches(store, merged, name, touched)
    return store.read(name).withColumn("action", F.coalesce("action", F.lit("kept")))


def merge_matches(store: TableStore, merged: DataFrame, name: str, scopes: DataFrame | None = None) -> None:
    """Merge a match fact into the stored one in place (see ``upsert_matches``).

    ``merged`` is the complete fact of ``scopes`` (of every scope when
    ``scopes`` is None); stored rows of other scopes are left untouched.
    """
    stored = store.read(name)
    if scopes is not None:
        stored = stored.join(scopes, list(SCOPE), "left_semi")
    values = [c for c in W.FACT_MATCH_COLUMNS if c not in ("match_id", "raw_id", "date_id", "home_team_id", "away_team_id")]

    def identity(df):
        return F.when(
            df["match_url"].isNotNull(), key_text(F.lit("url"), df["competition"], df["season"], df["match_url"])
        ).otherwise(key_text(F.lit("id"), df["raw_id"]))

    old = stored.select(identity(stored).alias("_identity"), F.struct(*values).alias("_old"), F.col("raw_id").alias("_old_raw_id"))
    new = merged.select(*W.FACT_MATCH_COLUMNS, identity(merged).alias("_identity"), F.struct(*values).alias("_new"))
    compared = new.join(old, "_identity", "full_outer").withColumn(
        "action",
        F.when(F.col("_new").isNull(), "deleted")
        .when(F.col("_old").isNull(), "inserted")
        .when(F.col("_old").eqNullSafe(F.col("_new")), "kept")
        .otherwise("updated"),
    )
    # A later load of equal values is kept, but its scope is replaced with the new raw id.
    is_new = (F.col("action") != "kept") | (F.col("_old_raw_id") != F.col("raw_id"))
    compared = store.stage(
        compared.select(
            *[F.coalesce(f"_new.{c}", f"_old.{c}").alias(c) if c in SCOPE else c for c in W.FACT_MATCH_COLUMNS],
            "action",
            is_new.alias("_is_new"),
        ),
        "merge",
    )
    changed = compared.where("_is_new").select(*SCOPE).distinct()
    if not changed.isEmpty():
        result = compared.where("action <> 'deleted'").drop("_is_new")
        store.replace_scopes(in_scopes(result, changed), name, changed)

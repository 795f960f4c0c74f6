"""The stored history of each player's clubs: one spell per unbroken run of seasons at a club."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.cleaning import player_lines
from matchday.plans.store import TableStore

SPELL = ("competition", "player_name", "team")
TOTALS = ("lines", "goals", "minutes")
TABLE = "player_clubs"


def season_spells(raw_players: DataFrame) -> DataFrame:
    """Each player's seasons at each club, as spells of one season."""
    lines = player_lines(raw_players).where("team IS NOT NULL")
    totals = lines.groupBy(*SPELL, "season").agg(
        F.count("*").alias("lines"), F.sum("goals").alias("goals"), F.sum("minutes_played").alias("minutes"),
        F.sum(F.xxhash64("raw_id").cast("decimal(20,0)")).alias("state"),
    )
    return totals.select(*SPELL, F.col("season").alias("first_season"), F.col("season").alias("last_season"), F.lit(1).alias("seasons"), *TOTALS, "state")


def loaded_seasons(spells: DataFrame) -> DataFrame:
    """``season``, its place ``no`` in the competition, and ``state``, a sum over its lines that changes when they do."""
    seasons = spells.groupBy("competition", F.col("first_season").alias("season")).agg(F.sum("state").cast("decimal(38,0)").alias("state"))
    order = Window.partitionBy("competition").orderBy(F.substring("season", 1, 4).try_cast("int"), "season")
    return seasons.withColumn("no", F.row_number().over(order))


def joined_spells(spells: DataFrame, seasons: DataFrame) -> DataFrame:
    """Spells that follow one another without a gap between their seasons, put together."""
    for end in ("first", "last"):
        spells = spells.join(seasons.select("competition", F.col("season").alias(f"{end}_season"), F.col("no").alias(f"_{end}")), ["competition", f"{end}_season"])
    by_time = Window.partitionBy(*SPELL).orderBy("_first")
    gap = F.coalesce(F.col("_first") > F.lag("_last").over(by_time) + 1, F.lit(False)).cast("int")
    runs = spells.withColumn("_gap", gap).withColumn("_run", F.sum("_gap").over(by_time))
    return runs.groupBy(*SPELL, "_run").agg(
        F.min_by("first_season", "_first").alias("first_season"), F.max_by("last_season", "_last").alias("last_season"),
        F.sum("seasons").cast("int").alias("seasons"), *(F.sum(c).alias(c) for c in TOTALS),
    ).drop("_run")


def load_club_history(store: TableStore, raw_players: DataFrame) -> DataFrame:
    """Bring the stored spells in line with the player lines and return them.

    A competition's newly loaded seasons extend the stored spells or begin new ones, if they
    come after all stored seasons; if stored seasons changed or a season came
    late, the competition's spells are made anew.  The loaded seasons are stored in the
    same table, as rows without a player, so that both change in one step: a
    load that is repeated, or started again after a stop, finds what is left to do.
    """
    fresh = store.stage(season_spells(raw_players), "season_spells")
    seasons = store.stage(loaded_seasons(fresh), "seasons")
    marks = seasons.select(
        "competition", F.lit(None).cast("string").alias("player_name"), F.lit(None).cast("string").alias("team"),
        F.col("season").alias("first_season"), F.col("season").alias("last_season"), F.col("no").alias("seasons"),
        *(F.lit(None).cast("long").alias(c) for c in TOTALS), "state",
    )
    stored = store.read(TABLE, like=marks)
    known = stored.where("player_name IS NULL").select("competition", F.col("first_season").alias("season"), F.col("state").alias("_state"))
    compared = store.stage(seasons.join(known, ["competition", "season"], "full").withColumn("same", F.col("state").eqNullSafe(F.col("_state"))), "compared")
    if not compared.where("NOT same").isEmpty():
        last = compared.where("same").groupBy("competition").agg(F.max("no").alias("_last"))
        changed = compared.where("NOT same").join(last, "competition", "left")
        late = F.col("_state").isNotNull() | F.col("_last").isNull() | (F.col("no") < F.col("_last"))
        anew = changed.where(late).select("competition").distinct()
        kept = stored.where("player_name IS NOT NULL").drop("state").join(anew, "competition", "left_anti")
        added = changed.select("competition", F.col("season").alias("first_season")).join(anew, "competition", "left_anti")
        new = fresh.join(added, ["competition", "first_season"], "left_semi").unionByName(fresh.join(anew, "competition", "left_semi"))
        spells = joined_spells(kept.unionByName(new.drop("state")), seasons)
        store.replace(spells.withColumn("state", F.lit(None).cast("decimal(38,0)")).unionByName(marks), TABLE)
    stored = store.read(TABLE, like=marks)
    latest = stored.where("player_name IS NULL").groupBy("competition").agg(F.max_by("first_season", "seasons").alias("_latest"))
    spells = stored.where("player_name IS NOT NULL").join(latest, "competition")
    return spells.select(*SPELL, "first_season", "last_season", "seasons", *TOTALS, (F.col("last_season") == F.col("_latest")).alias("is_current"))

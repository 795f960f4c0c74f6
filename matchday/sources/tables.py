"""Raw tables: schemas and readers.

The raw layer is what the loaders append to: fixtures, player season lines and
team stats, plus the saved pages.  Readers take a folder and return lazy
DataFrames; Parquet lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_MATCHES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("competition", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("round", T.StringType()),
        T.StructField("match_date", T.DateType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_goals", T.IntegerType()),
        T.StructField("away_goals", T.IntegerType()),
        T.StructField("home_xg", T.DecimalType(5, 2)),
        T.StructField("away_xg", T.DecimalType(5, 2)),
        T.StructField("venue", T.StringType()),
        T.StructField("attendance", T.IntegerType()),
        T.StructField("referee", T.StringType()),
        T.StructField("match_url", T.StringType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
    ]
)

RAW_PLAYER_STATS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("competition", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("match_url", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("minutes_played", T.IntegerType()),
        T.StructField("goals", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("shots", T.IntegerType()),
        T.StructField("shots_on_target", T.IntegerType()),
        T.StructField("passes_completed", T.IntegerType()),
        T.StructField("passes_attempted", T.IntegerType()),
        T.StructField("pass_accuracy", T.DecimalType(5, 2)),
        T.StructField("dribbles_completed", T.IntegerType()),
        T.StructField("dribbles_attempted", T.IntegerType()),
        T.StructField("yellow_cards", T.IntegerType()),
        T.StructField("red_cards", T.IntegerType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
    ]
)

RAW_TEAM_STATS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("competition", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("match_url", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("is_home", T.BooleanType()),
        T.StructField("possession", T.DecimalType(5, 2)),
        T.StructField("xg", T.DecimalType(5, 2)),
        T.StructField("xg_against", T.DecimalType(5, 2)),
        T.StructField("shots", T.IntegerType()),
        T.StructField("shots_on_target", T.IntegerType()),
        T.StructField("deep_completions", T.IntegerType()),
        T.StructField("ppda", T.DecimalType(6, 2)),
        T.StructField("corners", T.IntegerType()),
        T.StructField("fouls", T.IntegerType()),
        T.StructField("offsides", T.IntegerType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
    ]
)

PAGE_FILES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("competition", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

SCHEMAS = {
    "raw_matches": RAW_MATCHES,
    "raw_player_stats": RAW_PLAYER_STATS,
    "raw_team_stats": RAW_TEAM_STATS,
    "page_files": PAGE_FILES,
}

# Measures copied from a player season line into the player fact, in order.
PLAYER_MEASURES = (
    "minutes_played",
    "goals",
    "assists",
    "shots",
    "shots_on_target",
    "passes_completed",
    "passes_attempted",
    "pass_accuracy",
    "dribbles_completed",
    "dribbles_attempted",
    "yellow_cards",
    "red_cards",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table ``<folder>/<name>.parquet`` with its declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def raw_matches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_matches")


def raw_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_player_stats")


def raw_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_team_stats")


def page_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_files")

"""Keep league standings current while raw match rows arrive as a stream.

Raw match rows arrive in id order, in batches of any size.  A later load of
a match (same scope and report link) replaces the earlier one and copies
count once, exactly as ``raw_match_dedup`` decides over the whole table.

Every micro-batch (``foreachBatch``) stores its rows in a partition named by
the batch id and then derives the standings of the league seasons it touches
from all stored rows of those seasons, so it decides over the same rows as a
batch job would.  A batch that is replayed after a stop overwrites its own
partition, and the stream's checkpoint records the progress, so no row is
counted twice.  Stored rows share files across league seasons: their number
grows with the batches and not with the seasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday import SCOPE
from matchday.operators import analytics as A
from matchday.operators import cleaning as C
from matchday.operators import warehouse as W
from matchday.plans.store import TableStore, in_scopes
from matchday.sources.tables import RAW_MATCHES

STATE = "stream_matches"
STANDINGS = "stream_standings"

STREAM_STANDING_COLUMNS = (
    "competition",
    "season",
    "position",
    "team_name",
    "matches_played",
    "wins",
    "draws",
    "losses",
    "goals_scored",
    "goals_conceded",
    "goal_diff",
    "points",
)


def standings_of(raw_matches: DataFrame) -> DataFrame:
    """League standings of whole league seasons from all their raw match rows."""
    sides = A.sides(W.match_fact_from_rows(C.raw_match_dedup(raw_matches)))
    table = sides.groupBy(*SCOPE, "team_name").agg(
        F.count("*").cast("int").alias("matches_played"),
        F.count_if(F.col("outcome") == "W").cast("int").alias("wins"),
        F.count_if(F.col("outcome") == "D").cast("int").alias("draws"),
        F.count_if(F.col("outcome") == "L").cast("int").alias("losses"),
        F.sum("goals_for").cast("int").alias("goals_scored"),
        F.sum("goals_against").cast("int").alias("goals_conceded"),
        F.sum(F.col("goals_for") - F.col("goals_against")).cast("int").alias("goal_diff"),
        (F.count_if(F.col("outcome") == "W") * 3 + F.count_if(F.col("outcome") == "D")).cast("int").alias("points"),
    )
    return A.number_positions(table).select(*STREAM_STANDING_COLUMNS)


def _merge_batch(store: TableStore):
    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*[F.col(f.name).cast(f.dataType) for f in RAW_MATCHES.fields])
        if fresh.isEmpty():
            return
        (
            fresh.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(store.path(STATE))
        )
        stored = store.read(STATE)
        scopes = store.stage(stored.where(F.col("batch_id") == batch_id).select(*SCOPE).distinct(), "stream_scopes")
        store.replace_scopes(standings_of(in_scopes(stored.drop("batch_id"), scopes)), STANDINGS, scopes)

    return merge


def keep_standings(
    spark: SparkSession,
    landing: str,
    raw_team_stats: DataFrame,
    raw_matches_names: DataFrame,
    store: TableStore,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Run the match stream over everything that has arrived; return the standings.

    ``landing`` receives raw match rows as Parquet files in id order.  The
    standings columns do not depend on team stats (possession and PPDA are
    not among them); ``raw_team_stats`` and ``raw_matches_names`` are kept
    in the signature so a caller can pass what the batch job reads.
    """
    stream = spark.readStream.schema(RAW_MATCHES).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(_merge_batch(store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read(STANDINGS).select(*STREAM_STANDING_COLUMNS)

"""Raw-table hygiene: copies, superseded loads, anomalies and name variants.

Loads repeat rows: a page loaded twice appends the same fixture with a new id
(a *copy*), and a corrected page appends the match again with other values
(a *superseded* load).  These jobs pick the surviving rows with aggregations,
which combine map-side, so a hot key (one match loaded many times) never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday import SCOPE
from matchday.functions.names import normal_name

AUDIT = ("id", "scraped_at")


def value_columns(df: DataFrame) -> list[str]:
    """Columns that define a copy: all but the row id and the load time."""
    return [c for c in df.columns if c not in AUDIT]


def drop_copies(df: DataFrame, id_alias: str = "id") -> DataFrame:
    """Keep one row per group of rows equal in all columns but id and load time.

    The greatest id stays (with its load time).  NULLs compare equal, as in
    ``SELECT DISTINCT``.  One hash aggregation with a map-side combine.
    """
    vals = value_columns(df)
    kept = df.groupBy(*vals).agg(
        F.max("id").alias(id_alias),
        F.max_by("scraped_at", "id").alias("scraped_at"),
    )
    order = [id_alias if c == "id" else c for c in df.columns]
    return kept.select(*order)


def raw_match_dedup(raw: DataFrame) -> DataFrame:
    """Surviving raw match rows: copies removed, then the latest load per match.

    A match with a report link is identified by (competition, season,
    match_url); its greatest id wins, which also removes its copies.  Rows
    without a link only lose their copies.  Both rules are one grouped
    aggregation: the group key is the scope and the link, plus every other
    value column masked to NULL when a link exists, so linked rows group by
    their link and unlinked rows by all their values (NULLs equal).  One
    shuffle, combined map-side.
    """
    cols = raw.columns
    linked = F.col("match_url").isNotNull()
    masked = [
        F.when(~linked, F.col(c)).alias(f"_k_{c}")
        for c in value_columns(raw)
        if c not in (*SCOPE, "match_url")
    ]
    return (
        raw.groupBy(*SCOPE, "match_url", *masked)
        .agg(F.max_by(F.struct(*cols), "id").alias("row"))
        .select("row.*")
    )


def player_lines(raw_players: DataFrame) -> DataFrame:
    """Player season lines without copies; the surviving id is ``raw_id``."""
    return drop_copies(raw_players, id_alias="raw_id")


def raw_match_anomalies(raw: DataFrame) -> DataFrame:
    """Every raw match row with a data problem, with the sorted list of problems.

    ``copy``: a row equal in every value column has a greater id.
    ``superseded``: a row of the same match link has a greater id and other
    values.  The rest are per-row checks.  Both group checks aggregate first
    (one row per distinct value set), so a repeated row costs one combine.
    """
    vals = value_columns(raw)
    keyed = raw.withColumn("_vals", F.to_json(F.struct(*vals)))

    copy_max = keyed.groupBy("_vals").agg(F.max("id").alias("_copy_max"))

    per_vals = (
        keyed.where(F.col("match_url").isNotNull())
        .groupBy(*SCOPE, "match_url", "_vals")
        .agg(F.max("id").alias("_mv"))
    )
    ranked = per_vals.withColumn(
        "_rk",
        F.row_number().over(Window.partitionBy(*SCOPE, "match_url").orderBy(F.desc("_mv"))),
    ).where(F.col("_rk") <= 2)
    top = ranked.groupBy(*SCOPE, "match_url").agg(
        F.max(F.when(F.col("_rk") == 1, F.col("_vals"))).alias("_v1"),
        F.max(F.when(F.col("_rk") == 1, F.col("_mv"))).alias("_m1"),
        F.max(F.when(F.col("_rk") == 2, F.col("_mv"))).alias("_m2"),
    )

    joined = keyed.join(copy_max, "_vals", "left").join(top, [*SCOPE, "match_url"], "left")
    superseded = F.when(
        F.col("match_url").isNotNull(),
        F.when(F.col("_vals") == F.col("_v1"), F.coalesce(F.col("id") < F.col("_m2"), F.lit(False))).otherwise(
            F.col("id") < F.col("_m1")
        ),
    ).otherwise(F.lit(False))

    checks = [
        ("copy", F.col("id") < F.col("_copy_max")),
        ("no_away_goals", F.col("home_goals").isNotNull() & F.col("away_goals").isNull()),
        ("no_date", F.col("match_date").isNull()),
        ("no_score", F.col("home_goals").isNull()),
        ("no_team", F.col("home_team").isNull() | F.col("away_team").isNull()),
        ("no_url", F.col("match_url").isNull()),
        ("same_teams", F.coalesce(F.col("home_team") == F.col("away_team"), F.lit(False))),
        ("superseded", superseded),
    ]
    # Names are listed in sorted order, so the array is already sorted.
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return (
        joined.select("id", *SCOPE, problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


def team_name_variants(raw_matches: DataFrame, raw_players: DataFrame, raw_teams: DataFrame) -> DataFrame:
    """Team names that differ only in case, spacing or Unicode form.

    Rows are first counted per distinct text (a combine per text); only the
    distinct texts go through the Python normaliser, so the UDF cost follows
    the number of names, not the number of rows.
    """
    pair_counts = raw_matches.groupBy("home_team", "away_team").agg(F.count("*").alias("n"))
    player_counts = raw_players.where(F.col("team").isNotNull()).groupBy("team").agg(F.count("*").alias("n"))
    team_counts = raw_teams.where(F.col("team").isNotNull()).groupBy("team").agg(F.count("*").alias("n"))

    texts = (
        pair_counts.select(F.col("home_team").alias("text"))
        .union(pair_counts.select(F.col("away_team").alias("text")))
        .union(player_counts.select(F.col("team").alias("text")))
        .union(team_counts.select(F.col("team").alias("text")))
        .where(F.col("text").isNotNull())
        .distinct()
    )
    norms = texts.withColumn("norm_name", normal_name("text"))
    shared = norms.groupBy("norm_name").agg(
        F.array_sort(F.collect_list("text")).alias("variants")
    ).where(F.size("variants") >= 2)
    variant_norm = norms.join(shared.select("norm_name"), "norm_name", "left_semi")

    home = variant_norm.select(F.col("text").alias("home_team"), F.col("norm_name").alias("home_norm"))
    away = variant_norm.select(F.col("text").alias("away_team"), F.col("norm_name").alias("away_norm"))
    match_rows = (
        pair_counts.join(home, "home_team", "left")
        .join(away, "away_team", "left")
        .select(
            "n",
            F.explode(F.array_distinct(F.filter(F.array("home_norm", "away_norm"), lambda x: x.isNotNull()))).alias(
                "norm_name"
            ),
        )
    )
    single_rows = (
        player_counts.unionByName(team_counts)
        .join(variant_norm.withColumnRenamed("text", "team"), "team")
        .select("n", "norm_name")
    )
    row_counts = match_rows.unionByName(single_rows).groupBy("norm_name").agg(F.sum("n").cast("bigint").alias("rows"))
    return shared.join(row_counts, "norm_name", "left").select(
        "norm_name", "variants", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )

"""Saved league pages read straight from a folder of HTML files.

Pages are saved as ``<root>/<competition>/<season>[/<group>]/<kind>.html``.
``read_pages`` turns such a folder into the ``page_files`` shape the scrapes
read: one row per file with its whole text (``wholetext`` keeps a file in one
row), its path relative to the root as ``source``, and the file's
modification time as ``saved_at``.  The competition and season come from the
path, or from a mapping of folder names to display names when the folder
names are shortened forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions import surrogate_key


def read_pages(spark: SparkSession, root: str, competitions: dict[str, str] | None = None) -> DataFrame:
    """All ``*.html`` files under ``root`` as (page_id, source, competition, season, saved_at, html).

    ``page_id`` is a stable key of the relative path and the modification
    time, so a file saved again gets a new id and both copies are kept.
    ``competitions`` maps a competition folder name to its display name.
    """
    base = root.rstrip("/")
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.html")
        .text(base, wholetext=True)
        .select(
            F.col("value").alias("html"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_modification_time").alias("_mtime"),
        )
    )
    # File paths come as URIs, which escape accents and spaces.
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    folder = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder)
    below = F.regexp_replace("_path", r"^[^:/]+:(//[^/]*)?(?=/)", "")
    below = F.substring(below, F.lit(len(folder.toUri().getRawPath()) + 2), F.length("_path"))
    relative = F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))
    source = F.concat(F.lit(f"{base.rsplit('/', 1)[-1]}/"), relative)
    parts = F.split(relative, "/")
    folder_name = F.try_element_at(parts, F.lit(1))
    if competitions:
        mapping = F.create_map(*[x for k, v in competitions.items() for x in (F.lit(k), F.lit(v))])
        competition = F.coalesce(F.try_element_at(mapping, folder_name), folder_name)
    else:
        competition = folder_name
    return files.select(
        surrogate_key(source, "_mtime").alias("page_id"),
        source.alias("source"),
        competition.alias("competition"),
        F.try_element_at(parts, F.lit(2)).alias("season"),
        F.col("_mtime").cast("timestamp_ntz").alias("saved_at"),
        "html",
    )

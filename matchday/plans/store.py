"""A folder of stored Parquet tables with idempotent write modes.

Three ways to write, one per kind of table:

* ``insert_new``: append only rows whose key is not stored yet (dimensions and
  raw appends).  Stored rows never change; a rerun appends nothing.
* ``replace_scopes``: a new version in which the scopes that a job computed
  take the place of their earlier rows (facts and analytics).  League seasons
  share files, so the number of files does not grow with the number of seasons.
* ``replace``: a new version of the whole table.  It is written into a folder
  of its own and counts only once a marker file beside it says that it is
  complete, so a stopped write leaves the old version in place.  Old versions
  are kept; whoever runs the store may delete them.

Appends go through Spark's file commit protocol, so a stopped job leaves
either the old or the new files of a table; rerunning the job then converges
on the same state.  Reads go back to the stored files, which also
cuts the lineage between layers.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matchday import SCOPE
from matchday.session import checkpoint_dir


#: Ending of the marker beside a complete version.
_READY = ".ready"


class TableStore:
    """Stored tables under one root folder, one sub-folder per table.

    ``scratch_root`` holds staging tables that only cut a plan's lineage
    (parse once, read twice); it defaults to a sub-folder of ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, scratch_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.scratch_root = (scratch_root or f"{self.root}/_staging").rstrip("/")

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to the scratch area and read it back: the result has no lineage."""
        path = f"{self.scratch_root}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self._stored(path)

    def _stored(self, path: str) -> DataFrame:
        """The files under ``path``; scope columns are strings even where they are folder names like season=2023."""
        found = self.spark.read.parquet(path).schema
        fields = [StructField(f.name, StringType()) if f.name in SCOPE else f for f in found.fields]
        return self.spark.read.schema(StructType(fields)).parquet(path)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _folder(self, path: str):
        """A path and its file system, as Spark sees them."""
        context = self.spark.sparkContext
        found = context._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(context._jsc.hadoopConfiguration())

    def _names(self, path: str) -> list[str]:
        folder, fs = self._folder(path)
        return [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []

    def versions(self, name: str) -> list[str]:
        """Complete versions of a replaced table, oldest first."""
        return sorted(x.removesuffix(_READY) for x in self._names(self.path(name)) if x.endswith(_READY))

    def location(self, name: str) -> str:
        """Folder of the table's current rows: its newest complete version, or its own folder if it was never replaced."""
        versions = self.versions(name)
        return f"{self.path(name)}/{versions[-1]}" if versions else self.path(name)

    def exists(self, name: str) -> bool:
        """True when the table holds committed data (staging leftovers do not count)."""
        names = self._names(self.location(name))
        return any(x == "_SUCCESS" or not x.startswith(("_", ".")) for x in names)

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """The stored table; an empty frame shaped like ``like`` when none is stored."""
        if self.exists(name):
            return self._stored(self.location(name))
        if like is None:
            raise FileNotFoundError(self.path(name))
        return like.limit(0)

    def replace(self, df: DataFrame, name: str) -> None:
        """Write ``df``, which may read the table itself, as the table's new version."""
        number = int(self.versions(name)[-1].split("-")[0].removeprefix("_v")) + 1 if self.versions(name) else 1
        version = f"{self.path(name)}/_v{number:010d}-{uuid.uuid4().hex}"
        df.write.parquet(version)
        marker, fs = self._folder(version + _READY)
        fs.createNewFile(marker)

    def replace_scopes(self, df: DataFrame, name: str, scopes: DataFrame | None = None) -> None:
        """Put ``df`` in place of the stored rows of its league seasons; rows of others stay.

        ``scopes`` names further league seasons whose stored rows go, for a
        season that has no row left.
        """
        if self.exists(name):
            df = self.stage(df, f"{name}_scopes")
            gone = df.select(*SCOPE) if scopes is None else df.select(*SCOPE).unionByName(scopes.select(*SCOPE))
            df = in_scopes(self.read(name), gone.distinct(), "left_anti").unionByName(df)
        self.replace(df, name)

    def insert_new(self, df: DataFrame, name: str, key: list[str]) -> None:
        """Append rows of ``df`` whose key is not stored yet (NULL-safe key match)."""
        if self.exists(name):
            stored = self._stored(self.location(name)).select(*key)
            cond = [df[k].eqNullSafe(stored[k]) for k in key]
            df = df.join(stored, cond, "left_anti")
        df.write.mode("append").parquet(self.location(name))


def in_scopes(df: DataFrame, scopes: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose league season is among ``scopes`` (``left_anti``: is not); NULLs are equal."""
    named = scopes.select(*(F.col(c).alias(f"_{c}") for c in SCOPE))
    return df.join(named, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SCOPE], how)


def store_for(spark: SparkSession, folder: str, purpose: str) -> TableStore:
    """The store of one input folder and purpose.

    The root is ``matchday.store.root`` when the session sets it, else the
    ``matchday`` folder of the session's warehouse directory (the shared
    location of stored tables); each input folder gets its own sub-folder,
    so runs over different inputs never mix.  Staging tables go under the
    session's shared checkpoint folder (``spark.checkpoint.dir``).
    """
    base = spark.conf.get("matchday.store.root", None)
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/matchday"
    absolute = os.path.abspath(folder) if "://" not in folder else folder
    slug = re.sub(r"[^A-Za-z0-9_.-]+", "_", os.path.basename(absolute.rstrip("/"))) or "tables"
    digest = hashlib.md5(absolute.encode("utf-8")).hexdigest()[:10]
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    scratch = checkpoint_dir(spark, fallback=f"{warehouse}/_checkpoints").rstrip("/")
    return TableStore(
        spark, f"{base}/{slug}-{digest}/{purpose}", f"{scratch}/matchday/{slug}-{digest}/{purpose}"
    )


def sized(store: TableStore, names: list[str]) -> DataFrame:
    """(table_name, rows) of stored tables, counted from the stored files."""
    out = None
    for name in names:
        one = store.read(name).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint")
        )
        out = one if out is None else out.unionByName(one)
    return out

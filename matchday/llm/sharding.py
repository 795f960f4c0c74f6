"""Reproducible shuffle of a table into shards, computable from a row's number alone."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.staging import with_positions

ROUNDS = 6


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A well spread 64-bit value for each number and round key."""
    x = x + np.uint64((key * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sides(n: int) -> tuple[int, int]:
    a = max(1, int(np.ceil(np.sqrt(n))))
    return a, max(1, -(-n // a))


def _once(x: np.ndarray, a: int, b: int, seed: int, inverse: bool) -> np.ndarray:
    """One pass of the network over 0 to a*b-1: the two halves of a number change by turns."""
    high, low = x // np.uint64(b), x % np.uint64(b)
    for i in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
        size, other = (a, low) if i % 2 == 0 else (b, high)
        shift = _mixed(other, seed * ROUNDS + i + 1) % np.uint64(size)
        shift = (np.uint64(size) - shift) if inverse else shift
        if i % 2 == 0:
            high = (high + shift) % np.uint64(size)
        else:
            low = (low + shift) % np.uint64(size)
    return high * np.uint64(b) + low


def permuted(rows: np.ndarray, n: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """Place of each row number (0 to n-1) in a seeded permutation, or with ``inverse`` the row at each place.

    A Feistel network permutes a rectangle of at least n numbers; a result
    beyond n-1 goes through it again until it falls inside.
    """
    a, b = _sides(n)
    out = _once(np.asarray(rows, dtype=np.uint64), a, b, seed, inverse)
    while (beyond := out >= np.uint64(max(n, 1))).any():
        out[beyond] = _once(out[beyond], a, b, seed, inverse)
    return out.astype(np.int64)


def row_at(shard: int, slot: int, n: int, shards: int, seed: int = 0) -> int:
    """Row number that lies in a slot of a shard."""
    return int(permuted(np.array([slot * shards + shard]), n, seed, inverse=True)[0])


def sharded(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number`` (0 to n-1), ``shard`` and ``slot`` (gapless from 0 in each shard).

    Row numbers follow ``order``; the same rows get the same places on any
    cluster.  Shards differ by one row at most.  Columns of these names are
    replaced; an empty table stays empty; equal rows get places of their own.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    n = df.count()

    @F.pandas_udf("long")
    def place(rows: pd.Series) -> pd.Series:
        return pd.Series(permuted(rows.to_numpy(), n, seed))

    placed = with_positions(df.drop("shard", "slot"), [], order, "row_number").withColumn("_place", place("row_number"))
    return placed.withColumns(
        {"shard": (F.col("_place") % shards).cast("int"), "slot": F.floor(F.col("_place") / shards).cast("long")}
    ).drop("_place")

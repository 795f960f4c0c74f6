"""Find near copies among embedding vectors by comparing all of them in quantised tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.components import components
from matchday.llm.staging import staged

#: Vectors in a tile, and rows of a tile multiplied at once.
TILE, STRIP = 4096, 512
#: Pairs recomputed at once.
_PAIRS = 50_000


def quantised(x: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """8-bit numbers of unit vectors, their common step, and the length of each vector's rounding error."""
    step = float(np.abs(x).max(initial=1e-9)) / 127
    q = np.rint(x / step)
    return q.astype(np.int8), step, np.sqrt(((x - q * step) ** 2).sum(axis=1))


def close_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``x`` and ``y`` (doubles, no zero rows) whose cosine reaches ``threshold``, a strip of ``x`` at a time.

    The 8-bit product of two unit vectors is off by at most the first one's
    error times the second one's length plus the second one's error.  Only
    pairs that could reach the threshold within that are computed in full.
    """
    x_size, y_size = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    (qx, sx, ex), (qy, sy, ey) = quantised(x / x_size[:, None]), quantised(y / y_size[:, None])
    worst = ey.max(initial=0.0)
    least = (threshold - ex * (1 + worst) - worst - 1e-9) / (sx * sy)
    # Sums of 8-bit products are whole numbers, exact in this type up to the given number of components.
    kind = np.float32 if x.shape[1] * 127 * 127 < 2**24 else np.float64
    other = qy.astype(kind).T
    for a in range(0, len(x), STRIP):
        rows, columns = np.nonzero(qx[a : a + STRIP].astype(kind) @ other >= least[a : a + STRIP, None])
        for b in range(0, len(rows), _PAIRS):
            i, j = rows[b : b + _PAIRS] + a, columns[b : b + _PAIRS]
            near = np.einsum("ij,ij->i", x[i], y[j]) / (x_size[i] * y_size[j]) >= threshold
            yield i[near], j[near]


def joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (the smallest member of each node's group) after linking nodes ``a`` and ``b``."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            break
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        parents = np.arange(len(labels))
        np.minimum.at(parents, np.maximum(x, y), np.minimum(x, y))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        labels = parents[labels]
    return labels


def near_vectors(vectors: DataFrame, threshold: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, n_links, component_id and kept for every vector: its links with a cosine of ``threshold`` or more.

    All vectors are compared, in tiles of about 4,096.  Each pair of tiles
    returns a count and one link per linked vector, never the pairs.  Vectors
    that are null, empty, zero or hold null or non-finite components link with
    nothing; vectors of different lengths do not link.  Rows with an equal key count once; a null key has no component.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    usable = rows.where("id is not null and v is not null and size(v) > 0 and not exists(v, e -> e is null)")
    tiles = max(1, -(-usable.count() // TILE))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id").drop_duplicates("id")
        x = np.stack(group["v"].to_list())
        good = np.isfinite(x).all(axis=1) & (np.abs(x).max(axis=1) > 0)
        # Powers of two change no cosine, and keep the squares of very small and very large numbers within range.
        x = np.ldexp(x[good], -np.frexp(np.abs(x[good]).max(axis=1, initial=0))[1][:, None])
        small = x.astype(np.float32)
        exact = small if (small == x).all() else x
        return pd.DataFrame(
            {"tile": [key[0]], "size": [key[1]], "ids": [group["id"].to_numpy(np.int64)[good].tobytes()], "data": [exact.tobytes()]}
        )

    spread = usable.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")).withColumn("size", F.size("v"))
    blocks = spread.groupBy("tile", "size").applyInPandas(pack, "tile int, size int, ids binary, data binary")
    blocks = staged(blocks.where("length(ids) > 0"), "tiles")
    # On a ring of tiles, each compares itself with the half that follows; every pair meets once.
    steps = F.sequence(F.lit(0), F.lit(tiles // 2))
    ring = blocks.withColumn("step", F.explode(steps)).withColumn("other", F.pmod(F.col("tile") + F.col("step"), F.lit(tiles)))
    ring = ring.where((F.col("step") * 2 != tiles) | (F.col("tile") < F.col("other")))
    pairs = ring.select("size", "other", F.col("ids").alias("ids_a"), F.col("data").alias("data_a"), (F.col("step") == 0).alias("same"))
    pairs = pairs.join(blocks.select("size", F.col("tile").alias("other"), "ids", "data"), ["size", "other"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def numbers(data: bytes, n: int, size: int) -> np.ndarray:
            kind = np.float32 if len(data) == 4 * n * size else np.float64
            return np.frombuffer(data, kind).reshape(n, size).astype(float)

        for batch in batches:
            for r in batch.itertuples():
                ids = np.frombuffer(r.ids_a, np.int64), np.frombuffer(r.ids, np.int64)
                n = len(ids[0])
                x, y = (numbers(d, len(i), r.size) for d, i in zip((r.data_a, r.data), ids, strict=True))
                shift = 0 if r.same else n
                labels, links = np.arange(n + len(y)), np.zeros(n + len(y), np.int64)
                for i, j in close_pairs(x, y, threshold):
                    if r.same:
                        i, j = i[i != j], j[i != j]
                    else:
                        links += np.bincount(j + n, minlength=len(links))
                    links += np.bincount(i, minlength=len(links))
                    labels = joined(labels, i, j + shift)
                at = np.flatnonzero(links)
                both = np.concatenate(ids)
                yield pd.DataFrame({"id": both[at], "n": links[at], "root": both[labels[at]]})

    found = staged(pairs.mapInPandas(compare, "id long, n long, root long"), "links")
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    out = rows.select("id").dropDuplicates(["id"]).join(counts, "id", "left").join(groups.toDF("id", "component"), "id", "left")
    out = out.select(F.col("id").alias(key), F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))

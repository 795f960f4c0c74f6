"""Find documents whose texts are nearly the same, by consistent weighted sampling."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.components import components
from matchday.llm.staging import staged
from matchday.llm.words import WordHasher, chunks, encoded, mixed, windows

#: Words in a shingle, and the weighted Jaccard similarity from which documents count as near duplicates.
SHINGLE, SIMILARITY = 5, 0.8
#: Samples of a text, and samples per band.
SAMPLES, WIDTH = 64, 5
#: Samples of each band, from three random orders of all samples: a pair of similarity 0.8 shares no band once in
#: 15,000 times, one of 0.3 eleven times in twelve.
BANDS = np.concatenate([np.random.default_rng(i).permutation(SAMPLES)[: SAMPLES // WIDTH * WIDTH].reshape(-1, WIDTH) for i in range(3)])
#: Samples in which a sketch may differ: a pair of similarity 0.8 differs in more once in 250,000 times.
DIFFERENT = 27
#: Least shingles in a text's long sketch, and those of them in which two may differ: a pair of similarity 0.8 differs in
#: more once in 2.5 million times; of pairs of similarity 0.7, ten in eleven differ in more.
LONG_SAMPLES, LONG_DIFFERENT = 1024, 212
#: Parts of the nodes that meet all others of a band, one turn after the other: one in so many of those that are left.
TURNS = (64, 8, 1)
#: Groups that the documents compared with one hub are split into, and groups of hubs.
SALTS, HUB_SALTS = 256, 16
#: Bytes of text whose shingles a task keeps for the next comparison.
KEPT = 1 << 23
#: Slots of the document-frequency sketch; shingles share slots, so its size is fixed.
SLOTS = 1 << 18
#: Extra weight of the rarest shingles.  Copies make all that they share frequent, so a stronger weight would hide them.
RARITY = 0.01
#: Shingles sampled at once.
_BLOCK = 4096


def shingles(texts: Sequence[bytes], hasher: WordHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct shingles, sorted, and how often it holds them.

    A text of one to four words is a single shingle; one without words has none.
    """
    hashes, begins = hasher(texts)
    runs = windows(hashes, SHINGLE)
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        own = runs[a : b - SHINGLE + 1] if b - a >= SHINGLE else windows(hashes[a:b], b - a) if b > a else runs[:0]
        yield np.unique(own, return_counts=True)


def rarity_weights(docs: DataFrame, text: str) -> np.ndarray:
    """Weight of a shingle in each slot, from the document frequencies of all shingles in all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, seen, n = WordHasher(), np.zeros(SLOTS + 1, np.int64), 0
        for batch in batches:
            data = encoded(batch[text])
            for a, b in chunks(data):
                found = [s for s, _ in shingles(data[a:b], hasher)]
                seen[:SLOTS] += np.bincount(np.concatenate(found) % np.uint64(SLOTS), minlength=SLOTS)
            n += len(data)
        seen[SLOTS] = n
        slots = np.flatnonzero(seen)
        yield pd.DataFrame({"slot": slots, "n": seen[slots]})

    counts = docs.select(text).mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(SLOTS + 1)
    seen[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    n = max(seen[SLOTS], 1.0)
    return (1 + RARITY * np.maximum(np.log((1 + n) / (1 + seen[:SLOTS])), 0) / math.log(1 + n)).astype(np.float32)


def weighted(found: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return counts.astype(np.float32) * weights[found % np.uint64(SLOTS)]


def samples(found: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Improved consistent weighted samples of a set of weighted shingles (not empty).

    Two sets share a sample with a chance equal to their weighted Jaccard
    similarity.  Every shingle draws, per sample, r and c from a gamma
    distribution and b from 0 to 1 by hash alone; the least c / exp(r (t - b + 1))
    with t = floor(log(weight) / r + b) wins, and the sample is the shingle and t.
    """
    keys = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64))
    best, chosen = np.full(len(keys), np.inf, np.float32), np.zeros(len(keys), np.uint64)
    part, unit = np.uint64(0xFFFFFF), np.float32(2.0**-24)
    for a in range(0, len(found), _BLOCK):
        x = (found[a : a + _BLOCK, None] ^ keys) * np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
        y = x * np.uint64(0x9FB21C651E98DF25)
        y ^= y >> np.uint64(29)
        uniform = [(z & part).astype(np.float32) * unit + unit / 2 for z in (x, x >> np.uint64(24), y, y >> np.uint64(24))]
        r = -np.log(uniform[0] * uniform[1])
        c = np.log(-np.log(uniform[2] * uniform[3]))
        b = ((x >> np.uint64(48)) ^ (y >> np.uint64(48))).astype(np.float32) * np.float32(2.0**-16)
        t = np.floor(np.log(weight[a : a + _BLOCK, None]) / r + b)
        score = c - r * (t - b + 1)
        at = score.argmin(axis=0)
        least = score[at, np.arange(len(keys))]
        won = found[a + at] * np.uint64(31) + t[at, np.arange(len(keys))].astype(np.int64).view(np.uint64)
        chosen = np.where(least < best, won, chosen)
        best = np.minimum(least, best)
    return mixed(chosen + keys)


def signed(text: str, weights) -> Column:
    """Struct of ``content`` (digest of the words), ``size`` (distinct shingles), ``sketch`` and ``bands``.

    The sketch keeps four bits of every sample, one plane of 64 bits each.  All
    fields are null for a text without words.
    """
    order = mixed(np.arange(1, WIDTH + 1, dtype=np.uint64))
    salt = mixed(np.arange(1, len(BANDS) + 1, dtype=np.uint64))

    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for texts in batches:
            data, rows = encoded(texts), []
            for a, b in chunks(data):
                for t, (found, counts) in zip(data[a:b], shingles(data[a:b], hasher), strict=True):
                    if not len(found):
                        rows.append((None, None, None, None))
                        continue
                    own = samples(found, weighted(found, counts, weights.value))
                    bands = mixed((own[BANDS] * order).sum(axis=1) + salt)
                    planes = np.packbits([(own >> np.uint64(i) & np.uint64(1)).astype(bool) for i in range(4)], axis=1)
                    content = hashlib.blake2b(b" ".join(t.split()), digest_size=16).digest()
                    rows.append((content, len(found), planes.view(np.int64).ravel(), bands.view(np.int64)))
            yield pd.DataFrame(rows, columns=["content", "size", "sketch", "bands"], dtype=object)

    return F.pandas_udf(sign, "content binary, size long, sketch array<long>, bands array<long>")(text)


def long_sketch(found: np.ndarray) -> np.ndarray:
    """Two bits of the least of the distinct shingles ``found`` in each of many random orders, 64 orders in two planes."""
    factors = mixed(np.arange(1, LONG_SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(LONG_SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(found), 256):
        np.minimum(least, (found[a : a + 256, None] * factors).min(axis=0), out=least)
    bits = np.stack([mixed(least) >> np.uint64(i) & np.uint64(1) for i in range(2)]).astype(bool)
    return np.packbits(bits.reshape(2, -1, 64).swapaxes(0, 1), axis=2).view(np.int64).ravel()


def long_sketches(texts: DataFrame) -> DataFrame:
    """``node`` and ``long``, the long sketch of each id's text; ids with several rows are left out."""

    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = WordHasher()
        for batch in batches:
            data = encoded(batch)
            yield pd.Series([long_sketch(found) for a, b in chunks(data) for found, _ in shingles(data[a:b], hasher)], dtype=object)

    several = texts.groupBy("id").count().where("count > 1")
    once = texts.join(several, "id", "left_anti")
    return once.select(F.col("id").alias("node"), F.pandas_udf(sketch, "array<long>")("text").alias("long"))


def differing(one: Column, other: Column, samples: int, bits: int) -> Column:
    """Number of samples in which two sketches differ, given ``bits`` planes for every 64 samples."""
    total = F.lit(0)
    for word in range(samples // 64):
        planes = [one[i].bitwiseXOR(other[i]) for i in range(word * bits, (word + 1) * bits)]
        total += F.bit_count(reduce(Column.bitwiseOR, planes))
    return total


def may_be_near(one: str, other: str) -> Column:
    """False for two nodes whose counts of shingles or sketches rule out the similarity asked for.

    Two texts have at most as many shingles in common as either has that others hold too (``common``).
    """
    x, y = (lambda c: F.col(f"{one}.{c}")), (lambda c: F.col(f"{other}.{c}"))
    least = (x("size") + y("size")) * (SIMILARITY / (1 + SIMILARITY) - 1e-9)
    return (F.least(x("common"), y("common")) >= least) & (differing(x("sketch"), y("sketch"), SAMPLES, 4) <= DIFFERENT)


def texts_of(ids: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``rows`` whose id is one of ``ids``; few ids are sent to the texts, and not the other way round."""
    return staged(rows.join(staged(ids.toDF("id").distinct(), "needed"), "id", "left_semi"), "texts")


def unique_shingles(texts: DataFrame) -> DataFrame:
    """``node`` and ``alone``: how many shingles of each id's text no other text holds.

    An id with several rows is left out, since only one of its texts is the node.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            data, ids = encoded(batch["text"]), batch["id"].to_numpy()
            for a, b in chunks(data):
                found = [x for x, _ in shingles(data[a:b], hasher)]
                yield pd.DataFrame({"id": np.repeat(ids[a:b], [len(x) for x in found]), "shingle": np.concatenate(found).view(np.int64)})

    held = texts.mapInPandas(split, "id long, shingle long").groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("node"))
    several = texts.groupBy(F.col("id").alias("node")).count().where("count > 1")
    return held.where("n = 1").groupBy("node").agg(F.count("*").alias("alone")).join(several, "node", "left_anti")


def near_pairs(pairs: DataFrame, rows: DataFrame, weights) -> DataFrame:
    """Those of ``pairs`` (``a``, ``hub`` and further long columns) whose texts are near duplicates.

    A hub's text is sent once to each task that compares documents with it, and comes before them.
    """
    texts = texts_of(pairs.select(F.explode(F.array("a", "hub"))), rows)
    pairs = pairs.withColumn("salt", F.pmod(F.xxhash64("a"), F.lit(SALTS)))
    hubs = pairs.select(F.col("hub").alias("id"), "salt").distinct().join(texts, "id").withColumnRenamed("id", "hub")
    both = pairs.join(texts.withColumnRenamed("id", "a"), "a").unionByName(hubs, allowMissingColumns=True)
    kept = [c for c in pairs.columns if c != "salt"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, last, own, known, held = WordHasher(), None, [], {}, 0

        def weigh(t: bytes) -> tuple[np.ndarray, np.ndarray]:
            nonlocal held
            if t not in known:
                if held > KEPT:
                    known.clear()
                    held = 0
                held += len(t)
                found, counts = next(shingles([t], hasher))
                known[t] = found, weighted(found, counts, weights.value).astype(float)
            return known[t]

        def near(one, other) -> bool:
            (x, wx), (y, wy) = one, other
            _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
            common = np.minimum(wx[i], wy[j]).sum()
            # Rarity weights can lower the similarity by a small factor; that much is allowed for, and the plain one decides.
            enough = common * (1 + RARITY) >= SIMILARITY * (wx.sum() + wy.sum() - common)
            return bool(enough and len(i) >= SIMILARITY * (len(x) + len(y) - len(i)))

        for batch in batches:
            found = np.zeros(len(batch), bool)
            is_hub = batch["a"].isna().to_numpy()
            for k, (group, t) in enumerate(zip(zip(batch["hub"], batch["salt"], strict=True), encoded(batch["text"]), strict=True)):
                if is_hub[k]:  # rows of one key may hold several texts
                    own = [*own, weigh(t)] if group == last else [weigh(t)]
                    last = group
                else:
                    x = weigh(t)
                    found[k] = any(near(x, y) for y in own)
            yield batch.loc[found, kept]

    dealt = both.repartition("salt", F.pmod(F.xxhash64("hub"), F.lit(HUB_SALTS))).sortWithinPartitions("hub", "salt", F.col("a").asc_nulls_first())
    return dealt.mapInPandas(compare, ", ".join(f"{c} long" for c in kept))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``class_id`` (the smallest key of the document's class) for every row.

    Documents of equal words form one node.  Every band first compares its
    nodes with one of them, its best connected one, which a group of copies has
    most in common with; for most bands that is all.  Then the nodes left
    outside that one's class meet all others of the band, in three turns, so
    every two nodes of a band are compared or already in one class.  Nodes with
    too many shingles of their own to be near any other are left out before, and
    a longer sketch rules out most of the pairs that are left.
    Classes are the connected components of the links.  A text without words, or a null
    key, is alone; rows of one key count as one document.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    weights = docs.sparkSession.sparkContext.broadcast(rarity_weights(rows, "text"))
    signs = staged(rows.select("id", signed("text", weights).alias("s")).select("id", "s.*"), "signatures")
    nodes = signs.where("content is not null and id is not null").groupBy("content").agg(F.min("id").alias("node"))
    nodes = staged(nodes, "nodes")
    first = signs.join(nodes, (F.col("id") == F.col("node")) & (signs["content"] == nodes["content"]), "left_semi")
    bands = staged(first.select(F.col("id").alias("node"), "size", "sketch", F.explode(F.array_distinct("bands")).alias("band")), "bands")
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = staged(bands.join(shared, "band"), "members")
    # A node's score is the number of nodes in its bands: the original of many copies is in the most common bands.
    scores = members.groupBy("node").agg(F.sum("n").alias("score"))
    members = members.drop("n").join(scores, "node").withColumns({"own": F.col("node"), "common": F.col("size")})

    best = members.groupBy("band").agg(F.max(F.struct("score", -F.col("node"), "node", "size", "common", "sketch")).alias("hub"))
    best = staged(best.select("band", "hub.node", "hub.size", "hub.common", "hub.sketch", F.col("hub.node").alias("own")), "hubs")
    members = staged(members.drop("score").join(best.select("band", F.col("own").alias("main")), "band"), "members")
    members = members.withColumn("open", F.col("node") != F.col("main"))
    classes, compared = nodes.select("node", F.col("node").alias("own")), None
    for part in (None, *TURNS):
        hubs = best if part is None else members.where(F.col("open") & (F.pmod(F.xxhash64("node"), F.lit(part)) == 0))
        meet = (F.col("m.band") == F.col("h.band")) & (F.col("m.own") != F.col("h.own")) & may_be_near("m", "h")
        if part is not None:  # every band covers all its pairs, so two nodes need to meet in one only
            meet &= F.coalesce(differing(F.col("m.long"), F.col("h.long"), LONG_SAMPLES, 2) <= LONG_DIFFERENT, F.lit(True))
            meet &= F.array_min(F.array_intersect("m.bands", "h.bands")) == F.col("m.band")
        pairs = members.alias("m").join(hubs.alias("h"), meet).select(
            F.col("m.node").alias("a"), F.col("h.node").alias("hub"), F.col("m.own").alias("own_a"), F.col("h.own").alias("own_hub")
        )
        if part == 1:  # all that are left are hubs of one another
            pairs = pairs.groupBy(F.least("a", "hub").alias("x"), F.greatest("a", "hub").alias("y")).agg(
                *(F.max_by(c, "hub").alias(c) for c in ("a", "hub", "own_a", "own_hub"))
            ).drop("x", "y")
        pairs = pairs.distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "hub"], "left_anti")
        pairs = staged(pairs, "pairs")
        compared = pairs.select("a", "hub") if compared is None else compared.union(pairs.select("a", "hub"))
        links = near_pairs(pairs, rows, weights).select(F.col("own_a").alias("a"), F.col("own_hub").alias("b"))
        moves = staged(components(links), "moves")
        classes = _moved(classes, moves, "own")
        if part == 1:
            break
        members = _moved(_moved(members, moves, "own"), moves, "main")
        met = F.lit(False) if part is None else F.pmod(F.xxhash64("node"), F.lit(part)) == 0
        members = members.withColumn("open", F.col("open") & (F.col("own") != F.col("main")) & ~met)
        members = staged(members, "members")
        members = members.join(members.where("open").select("band").distinct(), "band", "left_semi")
        if part is None:
            rows = texts_of(members.select("node"), rows)
            members = members.join(unique_shingles(rows), "node", "left")
            members = members.withColumn("common", F.col("size") - F.coalesce("alone", F.lit(0))).drop("alone")
            members = members.where(F.col("common") >= F.col("size") * (SIMILARITY - 1e-9))
            more = members.groupBy("node").agg(F.collect_set("band").alias("bands")).join(long_sketches(rows), "node", "left")
            members = staged(members.join(more, "node"), "members")

    named = nodes.join(classes, "node").select(F.col("content").alias("c"), F.col("own").alias("class"))
    found = signs.join(named, (F.col("content") == F.col("c")) & F.col("id").isNotNull(), "left")
    return found.select(F.col("id").alias(key), F.coalesce("class", "id").alias("class_id"))


def _moved(df: DataFrame, moves: DataFrame, column: str) -> DataFrame:
    """``df`` with the classes in ``column`` replaced by those that they have become part of."""
    moved = df.join(moves.select(F.col("node").alias("_old"), F.col("component").alias("_new")), F.col(column) == F.col("_old"), "left")
    return moved.withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")

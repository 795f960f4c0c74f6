"""Mix sources by temperature: small sources are repeated, within a limit, so that large ones do not dominate."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.staging import SPREAD, staged, with_positions

#: Exponents tried at once while the range of the exponent is narrowed.
TRIED = 15


def word_count(text: str) -> Column:
    """Words of a text; one at least, so that every document takes part."""
    return F.greatest(F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)), F.lit(1)).cast("long")


def mixing_exponent(totals: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None) -> float:
    """Largest exponent of the source shares (0 even, 1 natural) whose entropy reaches ``min_entropy``, or smallest
    that repeats no source more than ``max_repeats`` times.

    ``totals`` has one row per source with its ``tokens``.  ``min_entropy`` is
    a share of the entropy of even weights.  With both targets, the repetition
    limit wins.  The range is narrowed by aggregates, so nothing is collected.
    """
    logs = totals.select(F.log("tokens").alias("x"))
    n, top, low = logs.agg(F.count("x"), F.max("x"), F.min("x")).first()
    if not n or n == 1:
        return 1.0
    floor = 0.0 if max_repeats is None else 1.0
    if max_repeats is not None and top > low:
        # The rarest source is repeated (largest / rarest) ** (1 - exponent) times.
        a, b = 0.0, 1.0
        for _ in range(50):
            middle = (a + b) / 2
            a, b = (a, middle) if (1 - middle) * (top - low) <= math.log(max(max_repeats, 1.0)) else (middle, b)
        floor = b
    if min_entropy is None:
        return floor if top > low else 1.0
    a, b = 0.0, 1.0
    for _ in range(5):
        tried = [a + (b - a) * i / (TRIED + 1) for i in range(1, TRIED + 1)]
        powers = [F.exp((F.col("x") - top) * e) for e in tried]
        sums = [F.sum(p) for p in powers] + [F.sum(p * (F.col("x") - top) * e) for p, e in zip(powers, tried, strict=True)]
        found = logs.agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).first()
        good = [math.log(found[i]) - found[i + TRIED] / found[i] >= min_entropy * math.log(n) for i in range(TRIED)]
        k = good.index(False) if False in good else TRIED
        a, b = ([a, *tried][k], [*tried, b][k])
    return max(a, floor if max_repeats is not None else 0.0)


def _keys(docs: DataFrame, source: str) -> list[str]:
    """Columns that tell documents apart: id and source, or all if there is no id."""
    if "doc_id" in docs.columns:
        return [c for c in docs.columns if c in ("doc_id", source)]
    return [c for c in docs.columns if c not in ("block", "place", "_size")]


def _shuffled(docs: DataFrame, source: str, seed: int) -> Column:
    """What the documents of a block are ordered by."""
    keys = _keys(docs, source)
    return F.xxhash64(*(keys if "doc_id" in keys else [F.to_json(F.struct(*keys))]), "block", F.lit(seed))


def mixed(
    docs: DataFrame,
    source: str = "source",
    tokens: Column | None = None,
    max_repeats: float | None = 2.0,
    min_entropy: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Every document as often as its source's weight asks for, with ``block`` and ``place``.

    A source's weight is its share of all tokens raised to the mixing exponent.
    The budget is the smallest that uses every source whole: the largest source
    appears once, others are repeated.  Each repetition (``block``, from 0) is
    a new permutation of the whole source; the last block ends where the
    source's budget is spent.  ``place`` (0 to 1) is the document's position
    in its source's budget: rows sorted by it hold all sources in their target
    weights at any point.  A null source is a source of its own; repeated rows
    count as documents; columns named block or place are replaced.  Without a
    ``doc_id`` column, whole rows are told apart.
    """
    tokens = word_count("text") if tokens is None else tokens
    rows = docs.drop("block", "place").withColumn("_tokens", tokens).withColumn("_source", F.struct(source))
    totals = staged(rows.groupBy("_source").agg(F.sum("_tokens").alias("tokens")), "sources")
    exponent = mixing_exponent(totals, max_repeats, min_entropy)
    largest = totals.agg(F.max("tokens")).first()[0] or 1
    budgets = totals.select(
        F.col("_source").alias("_s"), F.col("tokens").alias("_total"), F.pow(F.lit(largest) / F.col("tokens"), 1 - exponent).alias("_repeats")
    )
    blocks = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("_repeats") - 1e-9), F.lit(1)).cast("int") - 1))
    rows = rows.join(budgets, F.col("_source") == F.col("_s")).drop("_s").withColumn("block", blocks)
    rows = rows.withColumn("_key", _shuffled(docs, source, seed))
    rows = with_positions(rows, ["_source", "block"], ["_key"], "_before", F.col("_tokens"))
    spent = F.col("block") * F.col("_total") + F.col("_before")
    rows = rows.withColumn("place", spent / (F.col("_total") * F.col("_repeats"))).where("place < 1 - 1e-12 or block = 0")
    return rows.select(*(c for c in docs.columns if c not in ("block", "place")), "block", "place")


def repeated(docs: DataFrame, source: str = "source", tokens: Column | None = None, seed: int = 0, **targets: float | None) -> DataFrame:
    """The documents that ``mixed`` returns, each as often, but without their places.

    Only ids and sizes are shuffled: they tell where each source's last block
    ends, and every document then knows its repetitions by itself.  Takes the same targets as ``mixed``.
    """
    keys = _keys(docs, source)
    sizes = staged(docs.select(*keys, (word_count("text") if tokens is None else tokens).alias("_size")), "sizes")
    order = F.struct(F.pmod(F.xxhash64(_shuffled(docs, source, seed)), F.lit(SPREAD)), _shuffled(docs, source, seed))
    found = mixed(sizes, source, F.col("_size"), seed=seed, **targets).select(*keys, "block", order.alias("_at"))
    ends = staged(found.groupBy(F.struct(source).alias("_source"), "block").agg(F.max("_at").alias("_end")), "ends")
    rows = docs.withColumnRenamed("block", "_own").join(ends, F.struct(source) == F.col("_source")).where(order <= F.col("_end"))
    return rows.select(*(F.col("_own").alias(c) if c == "block" else c for c in docs.columns))

"""How text filters overlap: what each removes in every order, and its fair share of all removals.

Every row fails some set of the filters.  Counting the rows of each such set is
enough: a coalition of filters removes the rows that fail any of its members,
so all orders follow from the removals of all coalitions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.staging import staged
from matchday.llm.words import encoded

UPPER = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"


def text_failures(text: str | Column) -> Column:
    """Struct of four failures of a whole text, and ``digest``, a digest of it; a null text counts as empty.

    ``few_words``: fewer than 50 words; ``repeated_words``: fewer than 65 % of
    the words are different; ``upper``: more than 5 % of the characters are
    capitals A to Z; ``symbols``: holds one of ``SYMBOLS``.
    """

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for t in encoded(texts):
                words, capitals = t.split(), len(t) - len(t.translate(None, UPPER))
                rows.append((
                    len(words) < 50,
                    100 * len(set(words)) < 65 * len(words),
                    100 * capitals > 5 * len(t.decode("utf-8", "surrogatepass")),
                    len(t.translate(None, SYMBOLS)) < len(t),
                    hashlib.blake2b(t, digest_size=20).digest(),
                ))
            yield pd.DataFrame(rows, columns=["few_words", "repeated_words", "upper", "symbols", "digest"])

    schema = "few_words boolean, repeated_words boolean, upper boolean, symbols boolean, digest binary"
    return F.pandas_udf(judge, schema)(text)


def with_copies(rows: DataFrame, key: str, content: str) -> DataFrame:
    """Add ``is_copy``: another row of the same ``content`` has a smaller ``key``.

    Rows without a key come last, and rows with the same key are no copies of
    one another.  The join is on content and key together, so a text with many
    copies is spread over many tasks.
    """
    first = rows.groupBy(F.col(content).alias("_content")).agg(F.min(key).alias("_first"))
    found = rows.join(first, rows[content].eqNullSafe(F.col("_content")) & rows[key].eqNullSafe(F.col("_first")), "left")
    return found.select(*rows.columns, F.col("_content").isNull().alias("is_copy"))


def _inverse(matrix: list[list[Fraction]]) -> list[list[Fraction]]:
    """Inverse of a regular matrix of rationals."""
    n = len(matrix)
    rows = [[*row, *(Fraction(int(i == j)) for j in range(n))] for i, row in enumerate(matrix)]
    for i in range(n):
        pivot = next(j for j in range(i, n) if rows[j][i])
        rows[i], rows[pivot] = rows[pivot], [x for x in rows[i]]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for j in range(n):
            if j != i and rows[j][i]:
                rows[j] = [x - rows[j][i] * y for x, y in zip(rows[j], rows[i], strict=True)]
    return [row[n:] for row in rows]


class FairShares:
    """Shapley values as the solution of a weighted least-squares problem.

    The shares are those whose sums come closest to the removals of all
    coalitions, each weighted by the Shapley kernel, while adding up to what all
    filters remove together.  All arithmetic is in rationals, so it is exact.
    """

    def __init__(self, n: int):
        self.n = n
        self.weights = {
            sum(1 << i for i in s): Fraction(n - 1, math.comb(n, k) * k * (n - k)) for k in range(1, n) for s in combinations(range(n), k)
        }
        normal = [[sum(w for s, w in self.weights.items() if s >> i & s >> j & 1) for j in range(n)] for i in range(n)]
        self.solver = _inverse([[*(Fraction(x) for x in row), Fraction(1)] for row in normal] + [[Fraction(1)] * n + [Fraction(0)]])

    def __call__(self, removed: list[int]) -> list[int]:
        """Removals of each filter summed over all orders, from the ``removed`` rows of each coalition."""
        if self.n == 1:
            return [removed[1]]
        right = [sum(w * removed[s] for s, w in self.weights.items() if s >> i & 1) for i in range(self.n)] + [Fraction(removed[-1])]
        return [int(math.factorial(self.n) * sum(a * b for a, b in zip(row, right, strict=True))) for row in self.solver[: self.n]]


def audited(rows: DataFrame, filters: dict[str, Column], part: Column, losses: dict[str, Column]) -> DataFrame:
    """What every filter does at every step of every order, for each ``part`` of ``rows``.

    ``filters`` maps one-letter names to whether a row fails (null: it does
    not); ``losses`` names kinds of rows whose removal is counted apart.  One row
    per part, ``filter_order`` and ``step`` (its filter is that letter): kept after the step,
    removed by it, redundant (failing, but removed before), unique_fails (failing
    this filter only), one count per loss, and shapley (the filter's removals
    summed over all orders).  A null part counts as the empty string; an empty table gives no rows.
    Only counts per part and set of failures are shuffled, at most 2 ** filters of a part.
    """
    names = list(filters)
    mask = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(filters.values())), F.lit(0))
    facts = rows.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask"), *(F.when(c, 1).otherwise(0).alias(k) for k, c in losses.items()))
    counts = facts.groupBy("part", "mask").agg(F.count("*").alias("rows"), *(F.sum(k).alias(k) for k in losses))
    kinds = ["rows", *losses]
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", *kinds)).alias("found"))

    orders = list(permutations(range(len(names))))
    step_filter = np.array(orders).ravel()
    before = np.array([[sum(1 << f for f in o[:i]) for i in range(len(o))] for o in orders]).ravel()
    after = before | 1 << step_filter
    order_names = np.repeat(["".join(names[f] for f in o) for o in orders], len(names))
    steps = np.tile(np.arange(1, len(names) + 1), len(orders))
    losing = list(losses)

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shares = FairShares(len(names))
        coalitions = np.arange(1 << len(names))
        hit = (coalitions[:, None] & coalitions) != 0  # coalition by set of failures
        for batch in batches:
            for name, found in zip(batch["part"], batch["found"], strict=True):
                fails = {k: np.zeros(len(coalitions), np.int64) for k in kinds}
                for r in found:
                    for k in kinds:
                        fails[k][r["mask"]] = r[k]
                removed = {k: hit @ x for k, x in fails.items()}
                total = removed["rows"]
                gone = total[after] - total[before]
                yield pd.DataFrame({
                    "part": name, "filter_order": order_names, "step": steps,
                    "kept": fails["rows"].sum() - total[after], "removed": gone,
                    "redundant": total[1 << step_filter] - gone, "unique_fails": fails["rows"][1 << step_filter],
                    **{k: removed[k][after] - removed[k][before] for k in losing},
                    "shapley": np.array(shares(total.tolist()), np.int64)[step_filter],
                })

    columns = ["kept", "removed", "redundant", "unique_fails", *losing, "shapley"]
    return parts.mapInPandas(follow, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns))


def audited_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit of five filters over ``docs`` (doc_id, text, source), one part per source.

    Filters: A few words, B repeated words, C capitals, D symbols (see
    ``text_failures``), E a copy of a document with a smaller id, removed or not.  ``labels``
    (doc_id, quality, toxic) tell good and toxic documents; of several labels of one id, any counts.
    """
    facts = docs.select("doc_id", "source", text_failures("text").alias("f")).select("doc_id", "source", "f.*")
    facts = with_copies(staged(facts, "failures"), "doc_id", "digest")
    known = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    facts = facts.join(known, F.col("doc_id") == F.col("_id"), "left")
    filters = dict(zip("ABCDE", map(F.col, ("few_words", "repeated_words", "upper", "symbols", "is_copy")), strict=True))
    return audited(facts, filters, F.col("source"), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})

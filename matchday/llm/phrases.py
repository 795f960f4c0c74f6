"""Phrases whose words stand together more often than chance, from suffix trees that are built apart from one another.

The words after each place of a text are a suffix, cut after ``DEPTH`` words.
Suffixes that begin alike belong to one subtree, and first words are put
together into groups of subtrees by how many suffixes they have, so that every group fits
into a task's memory.  No group needs another one: a phrase occurs as often as the leaves below it say.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.staging import staged

#: Words of the longest phrase.
DEPTH = 3
#: Occurrences that a phrase needs.
LEAST = 10
#: Suffixes in a group of subtrees, so that it fits into a task's memory; more only if there were more than GROUPS groups.
BUDGET, GROUPS = 1_000_000, 20_000
#: Hash slots that first words are counted in to be grouped; fixed, so what the driver sees is too.
SLOTS = 1 << 16
#: Different suffixes that a task counts before it passes them on.
HELD = 200_000
#: Upper to lower case, and the marks and line ends that phrases do not cross to a line feed.
_PLAIN = bytes(10 if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """Words of each piece of a text between two marks."""
    for piece in text.translate(_PLAIN).split(b"\n"):
        if words := piece.split():
            yield words


def _counted(docs: DataFrame, parts, width: int) -> DataFrame:
    """``lang``, the ``width`` words ``w1``, ... of what ``parts`` finds in the pieces of each text, and how often (``n``).

    Tasks add up what they find before it is shuffled, so the same rows can come from several.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, found in seen.items():
                if not found:
                    continue
                words = [pa.array(list(w), pa.string()) for w in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), *words, pa.array(list(found.values()), pa.int64())], names)
            seen.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                own = seen.setdefault(lang, Counter())
                for words in pieces(text.as_py()):
                    own.update(parts(words))
                if sum(map(len, seen.values())) > HELD:
                    yield from flush()
        yield from flush()

    names = ["lang", *(f"w{i}" for i in range(1, width + 1)), "n"]
    columns = ", ".join(f"{c} string" for c in names[:-1])
    text = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.coalesce(F.col("text").cast("string"), F.lit("")))
    return text.mapInArrow(count, f"{columns}, n long")


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (a word) and ``f``, its occurrences."""
    found = _counted(docs, lambda words: zip(words), 1)
    return found.groupBy("lang", F.col("w1").alias("phrase")).agg(F.sum("n").alias("f"))


def subtree_groups(words: DataFrame, budget: int) -> tuple[DataFrame, int]:
    """``slot``, ``first`` and ``parts``: the groups that suffixes go to by their first word; and the number of groups.

    Slots of first words are put together up to ``budget`` suffixes, largest
    first.  One with more gets several groups, among which its suffixes are dealt by their second word.
    """
    sizes = words.groupBy(_slot("phrase").alias("slot")).agg(F.sum("f").alias("f")).orderBy(F.desc("f"), "slot").collect()
    budget = max(budget, sum(r["f"] for r in sizes) // GROUPS)
    rows, group, left = [], 0, 0
    for r in sizes:
        parts = -(-r["f"] // budget)
        if r["f"] > left:
            group, left = group + 1, budget
        rows.append((r["slot"], group - 1, parts))
        if parts > 1:
            group, left = group + parts - 1, 0
        else:
            left -= r["f"]
    return words.sparkSession.createDataFrame(rows, "slot int, first int, parts int"), max(group, 1)


def _slot(word: str):
    return F.pmod(F.xxhash64("lang", word), F.lit(SLOTS)).cast("int")


def phrase_counts(docs: DataFrame, words: DataFrame, least: int = LEAST, budget: int = BUDGET) -> DataFrame:
    """``lang``, ``phrase`` (two or three words) and ``f``, for phrases that occur ``least`` times or more in a piece."""

    def suffixes(words: list[bytes]):
        return zip(words, words[1:], [*words[2:], None])

    groups, n = subtree_groups(words, budget)
    found = _counted(docs, suffixes, DEPTH).withColumn("slot", _slot("w1")).join(F.broadcast(groups), "slot")
    found = found.withColumn("group", F.col("first") + F.pmod(F.xxhash64("w2"), F.col("parts")).cast("int"))
    dealt = found.select("group", "lang", F.concat_ws(" ", "w1", "w2").alias("pair"), "w3", "n").repartitionById(n, "group")
    leaves = dealt.groupBy("group", "lang", "pair", "w3").agg(F.sum("n").alias("n"))
    # A leaf counts for itself and for the pair above it; both lie in its group.
    above = F.when(F.col("w3").isNull(), F.array("pair")).otherwise(F.array("pair", F.concat_ws(" ", "pair", "w3")))
    nodes = leaves.select("group", "lang", F.explode(above).alias("phrase"), "n")
    return nodes.groupBy("group", "lang", "phrase").agg(F.sum("n").alias("f")).where(F.col("f") >= least).drop("group")


def scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add to each phrase its weakest cut: ``l`` and ``r``, the occurrences of its two sides, and ``score``.

    The score is 1,000,000 a^2 / (l r) without its fraction, with a the phrase's
    occurrences: how much more often the sides stand together than apart.  Of cuts with equal scores the first one counts.
    """
    counts = words.unionByName(phrases)
    parts = F.split("phrase", " ")
    cuts = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda k: F.struct(k.alias("k"), F.array_join(F.slice(parts, 1, k), " ").alias("head"), F.array_join(F.slice(parts, k + 1, DEPTH), " ").alias("tail")),
    )
    cut = phrases.select("lang", "phrase", F.col("f").alias("a"), F.explode(cuts).alias("c")).select("lang", "phrase", "a", "c.*")
    for side, name in (("head", "l"), ("tail", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    cut = cut.withColumn("score", F.expr("CAST(1000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0))"))
    cut = cut.withColumn("_sides", exact("l") * exact("r")).withColumn("score", F.expr("score div _sides"))
    weakest = cut.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("w"))
    return weakest.select("lang", "phrase", "w.a", "w.l", "w.r", "w.score")


def covered(phrases: DataFrame) -> DataFrame:
    """Phrases inside a longer one that makes up half of their occurrences or more."""
    parts = F.split("phrase", " ")
    inner = phrases.where(F.size(parts) == DEPTH).select(
        "lang", F.explode(F.array(*(F.array_join(F.slice(parts, i, DEPTH - 1), " ") for i in (1, 2)))).alias("phrase"), F.col("f").alias("longer")
    )
    most = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return phrases.join(most, ["lang", "phrase"]).where("2 * longer >= f").select("lang", "phrase")


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST, budget: int = BUDGET) -> DataFrame:
    """The ``top`` phrases of every language in ``docs`` (text, lang), best first.

    Words are counted in lower case (A to Z) and phrases do not cross marks or
    line ends.  Returns lang (null: ``und``), rank, phrase, a, l, r, n (all words of the language)
    and score.  Null and empty texts hold no words; an empty table gives no rows; repeated rows count each time.
    """
    words = staged(word_counts(docs), "words")
    phrases = staged(phrase_counts(docs, words, least, budget), "phrases")
    found = scored(phrases, words.where(F.col("f") >= least)).join(covered(phrases), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

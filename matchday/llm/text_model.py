"""Score texts with a language model that covers every text, and with a plain word count model beside it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.staging import staged
from matchday.llm.words import WordHasher, chunks, encoded

#: Bytes of an n-gram: the last one is predicted from those before.
ORDER = 6
#: N-grams and words are sent to every task from this share of the corpus, so at most 1/share of each length; the others are joined.
GRAM_SHARE, WORD_SHARE = 5e-7, 1e-6
#: Bytes of a text that one lane of the traversal reads, and bytes read by all lanes together.
LANE, TOGETHER = 256, 1 << 20
# A zero byte marks the start of a text; one inside a text becomes 255, which UTF-8 never uses.
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\0", b"abcdefghijklmnopqrstuvwxyz\xff")
_START = b"\0" * (ORDER - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def normal(texts: Sequence[str | None]) -> list[bytes]:
    """Lower-case words of each text, each followed by a space, and a line feed as the end."""
    return [b"".join(w + b" " for w in t.translate(_LOWER).split()) + b"\n" for t in encoded(texts)]


def _codes(data: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes that end at each place, from the ``size``th on, as a number."""
    out = np.zeros(max(len(data) - size + 1, 0), np.uint64)
    for i in range(size):
        out = out << np.uint64(8) | data[i : len(data) - size + 1 + i]
    return out


def corpus_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``kind``, ``key`` and ``n``: how often all texts hold each word (by hash) and each run of ``ORDER`` bytes."""

    def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(at, weights=np.concatenate([n for _, n in parts]), minlength=len(keys)).astype(np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        empty = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        found = {"word": empty, "gram": empty}
        for batch in batches:
            texts = normal(batch[text])
            for a, b in chunks(texts, 2 * TOGETHER):
                data = np.frombuffer(b"".join(_START + t for t in texts[a:b]), np.uint8)
                grams = _codes(data, ORDER)[data[ORDER - 1 :] != 0]
                for kind, keys in (("word", hasher(texts[a:b])[0]), ("gram", grams)):
                    found[kind] = merge([found[kind], np.unique(keys, return_counts=True)])
            if len(found["word"][0]) > 2_000_000:  # a long task passes on what it has
                yield from (pd.DataFrame({"kind": k, "key": x.view(np.int64), "n": n}) for k, (x, n) in found.items())
                found = {"word": empty, "gram": empty}
        yield from (pd.DataFrame({"kind": k, "key": x.view(np.int64), "n": n}) for k, (x, n) in found.items())

    counts = docs.select(text).mapInPandas(count, "kind string, key long, n long")
    return counts.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted value in sorted ``keys``; -1 if it is missing."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _named(size: int | np.ndarray, code: np.ndarray) -> np.ndarray:
    """One number for a context: its length and its last bytes."""
    size = np.asarray(size, np.uint64)
    return size << np.uint64(56) | code & ((np.uint64(1) << (np.uint64(8) * size)) - np.uint64(1))


class Automaton:
    """Weighted automaton of byte n-grams.

    A state is a context of up to five bytes.  An arc reads a byte, has its log
    probability and leads to the longest context that then applies.  A state
    without an arc for a byte fails over to the state that forgets the context's
    first byte; the root reads every byte.  Only arcs of whole n-grams count for
    a text; the n-grams that it has no arc for are returned with its score.
    """

    def __init__(self, grams: dict[int, tuple[np.ndarray, np.ndarray]], contexts: dict[int, tuple[np.ndarray, ...]]):
        """``grams`` by length: sorted codes and counts; ``contexts`` by length: sorted codes, total counts and number
        of different next bytes.  Probabilities are Witten-Bell estimates, mixed with all shorter contexts."""
        every = np.arange(256, dtype=np.uint64)
        counts, total, kinds = np.zeros(256), 0.0, 1.0
        if 1 in grams and len(grams[1][0]):
            counts[grams[1][0]] = grams[1][1]
            total, kinds = float(contexts[0][1][0]), float(contexts[0][2][0])
        level = every, (counts + kinds / 256) / (total + kinds)
        codes, chances, sizes = [every], [level[1]], [np.ones(256, np.uint64)]
        for k in range(2, ORDER + 1):
            gram, n = grams.get(k, (every[:0], every[:0]))
            if not len(gram):
                break
            own, total, kinds = contexts[k - 1]
            at = np.searchsorted(own, gram >> np.uint64(8))
            short = level[1][np.searchsorted(level[0], gram & np.uint64(256 ** (k - 1) - 1))]
            level = gram, (n + kinds[at] * short) / (total[at] + kinds[at])
            codes.append(gram), chances.append(level[1]), sizes.append(np.full(len(gram), k, np.uint64))
        codes, chances, sizes = map(np.concatenate, (codes, chances, sizes))
        one = np.uint64(1)
        context = _named(sizes - one, codes >> np.uint64(8))
        self.states, state = np.unique(context, return_inverse=True)
        size = self.states >> np.uint64(56)
        self.fail = np.maximum(_lookup(self.states, _named(np.maximum(size, one) - one, self.states)), 0)
        self.next = self.state_of(codes, np.minimum(sizes, np.uint64(ORDER - 1)))
        self.chance, self.size = np.log10(chances), sizes.astype(np.int8)
        self._hash(state.astype(np.uint64) << np.uint64(8) | codes & np.uint64(255))

    def state_of(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """State of the longest context that the last ``sizes`` bytes end with."""
        out = np.full(len(codes), -1)
        for less in range(ORDER):
            left = np.flatnonzero(out < 0)
            size = np.maximum(sizes[left].astype(int) - less, 0)
            out[left] = _lookup(self.states, _named(size, codes[left]))
        return out

    def _hash(self, arcs: np.ndarray) -> None:
        bits = int(4 * len(arcs)).bit_length()
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.slots, self.arcs = np.full(1 << bits, -1, np.int32), arcs
        left = np.arange(len(arcs))
        slot = (arcs * _MULTIPLIER >> self.shift).astype(np.int64)
        while len(left):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = left[free]
            missed = self.slots[slot] != left
            left, slot = left[missed], slot[missed] + 1 & self.mask

    def _arc(self, states: np.ndarray, read: np.ndarray) -> np.ndarray:
        """Number of the arc for each state and byte; -1 if there is none."""
        wanted = states.astype(np.uint64) << np.uint64(8) | read
        slot = (wanted * _MULTIPLIER >> self.shift).astype(np.int64)
        arc = self.slots[slot]
        left = np.flatnonzero((arc >= 0) & (self.arcs[arc] != wanted))
        while len(left):
            slot[left] = slot[left] + 1 & self.mask
            arc[left] = self.slots[slot[left]]
            left = left[(arc[left] >= 0) & (self.arcs[arc[left]] != wanted[left])]
        return arc

    def _read(self, states: np.ndarray, read: np.ndarray) -> np.ndarray:
        """Number of the arc that reads each byte, from the state or the first one it fails over to that has one."""
        arc = self._arc(states, read)
        left = np.flatnonzero(arc < 0)
        own = states[left]
        while len(left):
            own = self.fail[own]
            arc[left] = self._arc(own, read[left])
            missed = arc[left] < 0
            left, own = left[missed], own[missed]
        return arc

    def longest(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Size and probability of the longest arc that reads the last byte of each n-gram."""
        arc = self._read(self.state_of(grams >> np.uint64(8), np.full(len(grams), ORDER - 1)), grams & np.uint64(255))
        return self.size[arc], 10 ** self.chance[arc]

    def score(self, texts: Sequence[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Log10 probability of each text in normal form, without the n-grams that have no arc; and these n-grams.

        Every text is read from left to right.  A long one is read in several
        lanes at once, each of which begins in the state that the bytes before it lead to.
        """
        out = np.zeros(len(texts))
        data = np.frombuffer(b"".join(_START + t for t in texts), np.uint8)
        sizes = np.array([len(t) for t in texts])
        begins = np.cumsum(sizes + ORDER - 1) - sizes
        lanes = -(-sizes // LANE)
        text = np.repeat(np.arange(len(texts)), lanes)
        part = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        start = begins[text] + part * LANE
        length = np.minimum(sizes[text] - part * LANE, LANE)
        order = np.argsort(-length, kind="stable")
        text, start, length = text[order], start[order], length[order]
        code = np.zeros(len(start), np.uint64)
        for i in range(ORDER - 1, 0, -1):
            code = code << np.uint64(8) | data[start - i]
        state = self.state_of(code, np.full(len(code), ORDER - 1))
        total, lacking = np.zeros(len(start)), np.zeros(len(data), bool)
        active = np.searchsorted(-length, -np.arange(LANE), side="left")
        for step in range(int(length[0]) if len(length) else 0):
            n = active[step]
            own, read = state[:n], data[start[:n] + step]
            arc = self._read(own, read)
            whole = self.size[arc] == ORDER
            total[:n] += np.where(whole, self.chance[arc], 0.0)
            lacking[start[:n][~whole] + step] = True
            state[:n] = self.next[arc]
        np.add.at(out, text, total)
        grams = _codes(data, ORDER)[lacking[ORDER - 1 :]]
        return out, np.split(grams, np.cumsum(lacking)[begins + sizes - 1][:-1])


def fit_automaton(counts: DataFrame) -> tuple[Automaton, DataFrame, DataFrame]:
    """The automaton of the corpus whose counts are given, for its frequent n-grams; and the counts of all n-grams and
    contexts of each length ``k``."""
    grams = counts.where("kind = 'gram'")
    total = grams.agg(F.sum("n")).first()[0] or 0
    levels = [grams.select(F.lit(k).alias("k"), F.col("key").bitwiseAND((1 << 8 * k) - 1).alias("gram"), "n") for k in range(1, ORDER + 1)]
    tails = levels[0]
    for level in levels[1:]:
        tails = tails.union(level)
    tails = staged(tails.groupBy("k", "gram").agg(F.sum("n").alias("n")), "grams")
    context = F.shiftright("gram", 8)
    least = max(GRAM_SHARE * total, 1)
    kept = tails.where((F.col("n") >= least) | (F.col("k") == 1)).toArrow().sort_by([("k", "ascending"), ("gram", "ascending")])
    contexts = tails.groupBy((F.col("k") - 1).alias("k"), context.alias("gram")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    contexts = staged(contexts, "contexts")
    around = contexts.where(F.col("n") >= least).toArrow().sort_by([("k", "ascending"), ("gram", "ascending")])

    def by_length(table) -> dict[int, tuple[np.ndarray, ...]]:
        k = table["k"].to_numpy()
        columns = [table[c].to_numpy() for c in table.column_names[1:]]
        return {int(i): (columns[0][k == i].astype(np.uint64), *(c[k == i] for c in columns[1:])) for i in np.unique(k)}

    return Automaton(by_length(kept), by_length(around)), tails, contexts


def rare_chances(grams: DataFrame, model: Broadcast, tails: DataFrame, contexts: DataFrame) -> DataFrame:
    """``gram`` and ``log``, its log10 probability, for n-grams that the automaton has no arc for.

    The automaton knows the probability after the longest frequent context;
    the stored counts of the longer ones are mixed in as in the automaton.
    """

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Automaton.__new__(Automaton)
        vars(own).update(model.value[0])
        for batch in batches:
            size, chance = own.longest(batch["gram"].to_numpy().astype(np.uint64))
            yield pd.DataFrame({"gram": batch["gram"], "size": size.astype(np.int32), "chance": chance})

    begun = grams.select("gram").distinct().mapInPandas(begin, "gram long, size int, chance double")
    levels = begun.select("gram", "chance", F.explode(F.sequence(F.col("size") + 1, F.lit(ORDER))).alias("k"))
    tail = F.col("gram").bitwiseAND(F.expr("shiftleft(1L, 8 * k) - 1"))
    levels = levels.withColumn("tail", tail).withColumn("context", F.shiftright("tail", 8))
    levels = levels.join(tails.select("k", F.col("gram").alias("tail"), "n"), ["k", "tail"], "left").withColumn("k", F.col("k") - 1)
    levels = levels.join(contexts.select("k", F.col("gram").alias("context"), F.col("n").alias("total"), "kinds"), ["k", "context"], "left")
    mixed = F.aggregate(
        F.array_sort(F.collect_list(F.struct("k", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("total", F.lit(0)).alias("total"), "kinds"))),
        F.max("chance"),
        lambda p, x: F.when(x["total"] > 0, (x["n"] + x["kinds"] * p) / (x["total"] + x["kinds"])).otherwise(p),
    )
    return levels.groupBy("gram").agg(F.log10(mixed).alias("log"))


def scored(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every whole text by models of the texts for which ``training`` is true.

    Returns ``key``, n_tokens (words and one end), n_known (those in the
    training texts), train_tokens, base_score (words counted alone, with 0.1
    added to every count) and score (the automaton's), both as log10 of the
    text's probability.  A null text is empty; without training texts every word is
    unknown; repeated rows stay apart.
    """
    spark = docs.sparkSession
    counts = staged(corpus_counts(docs.where(training), text), "counts")
    words = counts.where("kind = 'word'").select("key", "n")
    n, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = docs.where(training).count()
    n, kinds = n + ends, kinds + (ends > 0)
    common = words.where(F.col("n") >= WORD_SHARE * n).toArrow().sort_by("key")
    floor = n + 0.1 * (kinds + 1)
    automaton, tails, contexts = fit_automaton(counts)
    shared = spark.sparkContext.broadcast(
        (vars(automaton), common["key"].to_numpy(), np.log10((common["n"].to_numpy() + 0.1) / floor))
    )
    end = float(np.log10((ends + 0.1) / floor))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parts, keys, logs = shared.value
        model, hasher = Automaton.__new__(Automaton), WordHasher()
        vars(model).update(parts)
        for batch in batches:
            texts, out = normal(batch), []
            for a, b in chunks(texts, TOGETHER):
                hashes, begins = hasher(texts[a:b])
                hashes = hashes.view(np.int64)
                at = _lookup(keys, hashes) if len(keys) else np.full(len(hashes), -1)
                found = np.concatenate([[0.0], np.cumsum(np.where(at >= 0, logs[at], 0.0))]) if len(keys) else np.zeros(len(hashes) + 1)
                rare = at < 0
                for i, (whole, lacking) in enumerate(zip(*model.score(texts[a:b]), strict=True)):
                    own = slice(begins[i], begins[i + 1])
                    out.append((own.stop - own.start + 1, found[own.stop] - found[own.start] + end, whole, hashes[own][rare[own]], lacking.view(np.int64)))
            yield pd.DataFrame(out, columns=["n_tokens", "base", "score", "rare", "lacking"])

    result = F.pandas_udf(score, "n_tokens long, base double, score double, rare array<long>, lacking array<long>")(text)
    rows = docs.select(key, text).withColumn("row", F.monotonically_increasing_id()).select("row", key, result.alias("r"))
    rows = staged(rows.select("row", key, "r.*"), "scores")
    # Words too rare for every task's table get their counts by a join.
    rare = rows.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(floor))).alias("more"), F.count_if(F.col("n").isNull()).alias("unknown")
    )
    # So do n-grams.
    lacking = rows.select("row", F.explode("lacking").alias("gram"))
    lacking = lacking.join(rare_chances(lacking, shared, tails, contexts), "gram").groupBy("row").agg(F.sum("log").alias("longer"))
    unknown = F.coalesce("unknown", F.lit(0)) + F.lit(0 if ends else 1)
    return rows.drop("rare", "lacking").join(rare, "row", "left").join(lacking, "row", "left").select(
        key, "n_tokens", (F.col("n_tokens") - unknown).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("longer", F.lit(0.0))).alias("score"),
    )

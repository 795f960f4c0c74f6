"""Text quality rules whose cutoffs come with a guarantee on how many good documents they lose."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.staging import staged
from matchday.llm.words import WordHasher, chunks, encoded, windows

SYMBOLS = b"#*$%&|<>"
#: Marks that are rare in prose; counted apart from SYMBOLS.
MARKS = b"!@^~_=+{}[]\\/"
UPPER = bytes(range(65, 91))

FEATURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_upper long, n_marks long"
)

#: Share of a document that each rule measures; a document above the rule's cutoff is rejected.
RULES = {
    "symbols": "n_symbols / word_chars",
    "marks": "n_marks / word_chars",
    "upper": "n_upper / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}
#: Cutoffs tried for every rule.
CUTOFFS = [round(i / 40, 3) for i in range(1, 40)]


def _repeated(hashes: np.ndarray, begins: np.ndarray, n: int = 3) -> np.ndarray:
    """For each text, its words that lie in a run of ``n`` words found twice or more in that text."""
    runs = windows(hashes, n)
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    inside = np.flatnonzero(text[: len(runs)] == text[n - 1 :]) if len(runs) else np.zeros(0, int)
    order = inside[np.lexsort((runs[inside], text[inside]))]
    same = (runs[order][1:] == runs[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    covered = np.zeros(len(hashes), bool)
    for i in range(n):
        covered[twice + i] = True
    return np.bincount(text[covered], minlength=len(begins) - 1)


def text_features(text: str | Column) -> Column:
    """Struct of the counts that the quality rules use, over each whole text; all zero for a null text."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for texts in batches:
            rows = []
            data = encoded(texts)
            for a, b in chunks(data):
                hashes, begins = hasher(data[a:b])
                for t, words, repeated in zip(data[a:b], np.diff(begins), _repeated(hashes, begins), strict=True):
                    lines = [x for x in t.split(b"\n") if x.strip()]
                    chars = len(t.decode("utf-8", "surrogatepass")) - sum(t.count(c) for c in b" \t\n\v\f\r")
                    marks = [len(t) - len(t.translate(None, x)) for x in (SYMBOLS, UPPER, MARKS)]
                    rows.append((words, chars, marks[0], len(lines) - len(set(lines)), repeated, len(lines), *marks[1:]))
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in FEATURES.split(", ")]).astype("int64")

    return F.pandas_udf(count, FEATURES)(text)


def base_failed(f: str) -> Column:
    """Fewer than 50 words, or more than half of the words in repeated runs of three."""
    return (F.col(f"{f}.n_words") < 50) | (100 * F.col(f"{f}.n_repeat_words") > 50 * F.col(f"{f}.n_words"))


def _share(rule: str, f: str) -> Column:
    top, bottom = RULES[rule].split(" / ")
    return F.coalesce(F.try_divide(F.col(f"{f}.{top}"), F.col(f"{f}.{bottom}")), F.lit(0.0))


def binomial_tail(k: int, n: int, p: float) -> float:
    """Chance of at most ``k`` hits in ``n`` trials of chance ``p``."""
    if k >= n:
        return 1.0
    i = np.arange(k + 1)
    logs = np.array([math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) for j in i])
    return float(min(1.0, np.exp(logs + i * math.log(p) + (n - i) * math.log1p(-p)).sum()))


def _stratum(name: str) -> Column:
    """The stratum as text; rows without one are a stratum of their own."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def fit_cutoffs(labelled: DataFrame, stratum: str, f: str = "_f", loss: float = 0.05, doubt: float = 0.05) -> dict:
    """Cutoffs per stratum and rule that together lose at most ``loss`` of the good documents, with confidence 1 - ``doubt``.

    ``labelled`` has the stratum, the counts ``f`` and ``quality`` (1 good, 0
    poor; other rows are ignored).  The documents beyond the k-th highest share
    of each rule are together at most as many as k x rules random draws would
    leave out (Tukey's tolerance regions), so one binomial bound covers the joint
    loss of all rules.  It also covers every looser cutoff, so none of them needs
    a correction; ``doubt`` is split over the strata only.  With four strata
    229 good documents are enough.  Of the certified cutoffs, the one is taken
    that rejects most poor documents net of ten times the good ones, as shares;
    the loosest of equals.

    All strata together are fitted in the same way, under the stratum None.
    Where a stratum finds no cutoff of its own for a rule, it gets that one,
    loosened until it rejects none of the stratum's labelled good documents.  In
    a stratum with few labels the loss is thus bounded over all strata together,
    not in the stratum itself.  Returns {(stratum, rule): cutoff}.
    """
    counts = labelled.where(F.col("quality").isin(0, 1) & ~base_failed(f)).select(
        _stratum(stratum).alias("s"), F.col("quality").alias("q"),
        *(F.least(F.ceil(_share(r, f) * 40 - 1e-9), F.lit(40)).cast("int").alias(r) for r in RULES),
    )
    # A share in step i exceeds the cutoffs below i/40.
    steps = counts.select("s", "q", F.explode(F.create_map(*(x for r in RULES for x in (F.lit(r), F.col(r))))).alias("rule", "step"))
    seen = defaultdict(lambda: np.zeros((2, 41), int))
    for r in steps.groupBy("s", "q", "rule", "step").count().toLocalIterator():
        for s in (r["s"], None):
            seen[s, r["rule"]][r["q"], r["step"]] += r["count"]
    strata = len({s for s, _ in seen})
    found = {}
    for key, by_step in seen.items():
        total = by_step.sum(axis=1)
        above = total[:, None] - by_step.cumsum(axis=1)
        best = 0.0
        for i in range(39, 0, -1):
            poor, good = above[0, i], above[1, i]
            gain = poor / max(total[0], 1) - 10 * good / max(total[1], 1)
            if gain > best + 1e-12 and binomial_tail(len(RULES) * (good + 1) - 1, total[1], loss) <= doubt / strata:
                found[key], best = CUTOFFS[i - 1], gain
    for (s, rule), by_step in seen.items():
        if (s, rule) not in found and (None, rule) in found:
            highest = int(np.flatnonzero(by_step[1]).max(initial=0))
            found[s, rule] = max(found[None, rule], highest / 40)
    return found


def verdict(cutoffs: dict, stratum: str, f: str = "_f") -> Column:
    """True for documents that pass the base rules and every cutoff of their stratum, or of all strata if it has none."""
    kept = ~base_failed(f)
    for rule in RULES:
        limits = [x for (s, r), c in cutoffs.items() if r == rule and s is not None for x in (F.lit(s), F.lit(c))]
        limit = F.lit(cutoffs.get((None, rule))).cast("double")
        if limits:
            limit = F.coalesce(F.try_element_at(F.create_map(*limits), _stratum(stratum)), limit)
        kept &= F.coalesce(_share(rule, f) <= limit, F.lit(True))
    return kept


def with_verdict(docs: DataFrame, labels: DataFrame, kept: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with their counts as ``_f`` and ``_kept``, by cutoffs fitted on ``labels`` (doc_id, quality).

    Strata are the languages in ``lang``; documents without one are a stratum too.  Null texts and texts without words fail these.
    Repeated rows get the same verdict.  Texts are counted once; the result has the columns ``kept`` of ``docs`` (all by default).
    """
    columns = docs.columns if kept is None else kept
    counted = staged(docs.select(*dict.fromkeys([*columns, "doc_id", "lang"]), text_features("text").alias("_f")), "counts")
    good = labels.select("doc_id", "quality").dropna().distinct()
    cutoffs = fit_cutoffs(counted.select("doc_id", "lang", "_f").join(good, "doc_id"), "lang")
    return counted.select(*columns, "_f", verdict(cutoffs, "lang").alias("_kept"))

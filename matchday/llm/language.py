"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = 4
#: Labelled documents that each language's model is fitted on at most, and characters taken from each, from its first letter on.
SAMPLE, EXCERPT = 400, 5_000
DISCOUNT = 0.75
#: A text is rejected if it lies this many times as far above the median as all but the given share of held-back texts.
SLACK, OUTLIERS = 2.0, 0.03
_SPACE = 32
#: Characters scored at once.
_CHUNK = 1 << 17


def letter_table() -> np.ndarray:
    """Each code point's lower-case letter, or a space if it is no letter."""
    out = np.full(0x110000, _SPACE, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            out[i] = ord(low) if len(low) == 1 else i
    return out


def letters(text: str | None, table: np.ndarray) -> np.ndarray:
    """Lower-case letters of a text, with one space at each end and between words; empty if it has no letter."""
    if not isinstance(text, str) or not text:
        return np.zeros(0, np.uint64)
    codes = table[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4")]
    codes = codes[np.concatenate([[True], (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)])]
    return codes.astype(np.uint64) if len(codes) > 1 else np.zeros(0, np.uint64)


def _grams(codes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` characters from each position; one to one while they fit into 64 bits."""
    out = np.zeros(max(len(codes) - k + 1, 0), np.uint64)
    for i in range(k):
        out = out * np.uint64(0x100000001B3) + codes[i : len(codes) - k + 1 + i] + np.uint64(1)
    return out


def _fit(codes: np.ndarray) -> list[dict[str, np.ndarray]]:
    """For each length: the n-grams' hashes (sorted), their first and last parts, log probability, and log weight of
    backing off from them."""
    hashes = [np.zeros(max(len(codes) + 1, 0), np.uint64), *(_grams(codes, k) for k in range(1, ORDER + 1))]
    unique = [np.unique(h, return_index=True, return_counts=True) for h in hashes]
    model = [{"gram": unique[0][0], "p": np.array([-np.log(5000.0)])}]
    for k in range(1, ORDER + 1):
        gram, at, count = unique[k]
        if k < ORDER:  # how many different characters stand before it
            longer = unique[k + 1][1]
            count = np.maximum(np.bincount(np.searchsorted(gram, hashes[k][longer + 1]), minlength=len(gram)), 1)
        first, last = hashes[k - 1][at], hashes[k - 1][at + 1]
        context = np.searchsorted(unique[k - 1][0], first)
        total = np.bincount(context, weights=count, minlength=len(unique[k - 1][0]))
        kinds = np.bincount(context, minlength=len(total))
        with np.errstate(divide="ignore", invalid="ignore"):
            back = np.where(total > 0, DISCOUNT * kinds / total, 1.0)
        lower = np.exp(model[k - 1]["p"][np.searchsorted(unique[k - 1][0], last)])
        p = (count - DISCOUNT) / total[context] + back[context] * lower
        model[k - 1]["back"] = np.log(back)
        model.append({"gram": gram, "first": first, "last": last, "p": np.log(p)})
    model[ORDER]["back"] = np.zeros(len(model[ORDER]["gram"]))
    return model


class LanguageModels:
    """Character models of several languages, side by side in sorted hash arrays."""

    def __init__(self, fitted: dict[str, list[dict[str, np.ndarray]]]):
        self.names = sorted(fitted)
        self.letters = letter_table()
        self.limits = np.full((2, len(self.names)), np.inf)
        self.gram, self.p, self.back = [np.zeros(1, np.uint64)], [np.full((1, len(self.names)), -np.log(5000.0))], []
        for k in range(ORDER + 1 if self.names else 0):
            if k:
                parts = [np.concatenate([fitted[n][k][x] for n in self.names]) for x in ("gram", "first", "last")]
                gram, at = np.unique(parts[0], return_index=True)
                first, last = (np.searchsorted(self.gram[k - 1], x[at]) for x in parts[1:])
                self.gram.append(gram)
                self.p.append(self.back[k - 1][first] + self.p[k - 1][last])
            back = np.zeros((len(self.gram[k]), len(self.names)))
            for j, n in enumerate(self.names):
                own = np.searchsorted(self.gram[k], fitted[n][k]["gram"])
                self.p[k][own, j] = fitted[n][k]["p"]
                back[own, j] = fitted[n][k]["back"]
            self.back.append(back)
        self.p = [x.astype(np.float32) for x in self.p]
        self.back = [x.astype(np.float32) for x in self.back]

    def _scores(self, codes: np.ndarray) -> np.ndarray:
        """Log probability in each language of every character from the ``ORDER``th on."""
        size = len(codes) - ORDER + 1
        out = np.zeros((size, len(self.names)), np.float32)
        left = np.arange(size)
        for k in range(ORDER, 0, -1):  # from the longest n-gram to shorter ones, for what is not yet found
            part = codes if k == ORDER else None
            hashes = _grams(part, k) if part is not None else self._at(codes, left + ORDER - k, k)
            at = np.minimum(np.searchsorted(self.gram[k], hashes), len(self.gram[k]) - 1)
            found = self.gram[k][at] == hashes
            if found.all():
                out[left] += self.p[k][at]
                return out
            out[left[found]] += self.p[k][at[found]]
            left = left[~found]
            before = self._at(codes, left + ORDER - k, k - 1)
            at = np.minimum(np.searchsorted(self.gram[k - 1], before), len(self.gram[k - 1]) - 1)
            out[left] += np.where((self.gram[k - 1][at] == before)[:, None], self.back[k - 1][at], 0)
        out[left] += self.p[0][0]
        return out

    @staticmethod
    def _at(codes: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
        out = np.zeros(len(places), np.uint64)
        for i in range(k):
            out = out * np.uint64(0x100000001B3) + codes[places + i] + np.uint64(1)
        return out

    def entropies(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, and the number of characters scored."""
        sums, sizes = np.zeros((len(texts), len(self.names))), np.zeros(len(texts), int)
        held, rows, total = [], [], 0

        def flush():
            nonlocal held, rows, total
            if held:
                scores = self._scores(np.concatenate(held))
                begin = 0
                for row, part in zip(rows, held, strict=True):
                    sums[row] += scores[begin : begin + len(part) - ORDER + 1].sum(axis=0, dtype=float)
                    begin += len(part)
            held, rows, total = [], [], 0

        for i, text in enumerate(texts):
            codes = letters(text, self.letters)
            if not len(codes):
                continue
            codes = np.concatenate([np.full(ORDER - 2, _SPACE, np.uint64), codes])
            sizes[i] = len(codes) - ORDER + 1
            for a in range(0, len(codes) - ORDER + 1, _CHUNK):  # parts overlap by the characters before the first scored one
                part = codes[a : a + _CHUNK + ORDER - 1]
                held.append(part)
                rows.append(i)
                total += len(part)
                if total >= _CHUNK:
                    flush()
        flush()
        return -sums / np.maximum(sizes, 1)[:, None], sizes

    def calibrate(self, texts: Sequence[str], langs: Sequence[str]) -> None:
        """Set each language's entropy limit from texts that its model has not seen."""
        entropy, sizes = self.entropies(texts)
        for j, name in enumerate(self.names):
            own = np.array([x == name for x in langs], bool) & (sizes > 0)
            if own.any():
                middle = np.median(entropy[own, j])
                # Short texts scatter more: their distance from the median is taken times the root of their length.
                off = (entropy[own, j] - middle) / (1 + 20 / np.sqrt(sizes[own]))
                self.limits[:, j] = middle, max(SLACK * np.quantile(off, 1 - OUTLIERS), 0.5)

    def predict(self, texts: Sequence[str | None]) -> pd.DataFrame:
        if not self.names:
            return pd.DataFrame({"lang": ["und"] * len(texts), "score": 0.0, "entropy": 0.0, "accepted": False})
        entropy, sizes = self.entropies(texts)
        best = entropy.argmin(axis=1)
        least = entropy[np.arange(len(texts)), best]
        middle, width = self.limits[:, best]
        with np.errstate(invalid="ignore"):
            accepted = (sizes > 0) & ~(least - middle > width * (1 + 20 / np.sqrt(np.maximum(sizes, 1))))
        odds = np.exp(-(entropy - least[:, None]) * np.minimum(sizes, 50)[:, None]).sum(axis=1)
        return pd.DataFrame(
            {
                "lang": np.where(sizes > 0, np.array(self.names, object)[best], "und"),
                "score": np.where(sizes > 0, 1 / odds, 0.0),
                "entropy": np.where(sizes > 0, least, 0.0),
                "accepted": accepted,
            }
        )


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModels:
    """Models of the languages in ``labelled`` (doc_id, text, lang); rows with a null are ignored.

    Each language is fitted in a task of its own on ``sample`` documents at
    most, chosen by a hash of doc_id, and on 5,000 characters of each; every
    fifth is held back to set the limit for rejection.  A language with fewer than five rejects no text.
    Where two languages fit a text equally well, the first in the alphabet is taken.
    """
    rows = labelled.select("doc_id", "text", F.col("lang").cast("string")).dropna().where(F.col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("text", F.substring("text", F.regexp_instr("text", F.lit(r"\p{L}")), F.lit(EXCERPT)))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    rows = rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= sample)

    def fit(key, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_n")
        back = (group["_n"] % 5 == 0).to_numpy()
        table = letter_table()
        codes = [letters(t, table) for t in group["text"][~back]]
        codes = [np.full(ORDER - 2, _SPACE, np.uint64), *(c[1:] if i else c for i, c in enumerate(codes))]
        model = _fit(np.concatenate(codes))
        return pd.DataFrame(
            {
                "lang": key[0],
                "k": range(ORDER + 1),
                **{x: [m.get(x, np.zeros(0)).tobytes() for m in model] for x in ("gram", "first", "last", "p", "back")},
                "held": [list(group["text"][back]) if k == 0 else [] for k in range(ORDER + 1)],
            }
        )

    schema = "lang string, k int, gram binary, first binary, last binary, p binary, back binary, held array<string>"
    fitted: dict[str, list] = {}
    texts, langs = [], []
    for r in sorted(rows.groupBy("lang").applyInPandas(fit, schema).collect(), key=lambda r: (r["lang"], r["k"])):
        kinds = {"gram": np.uint64, "first": np.uint64, "last": np.uint64, "p": float, "back": float}
        fitted.setdefault(r["lang"], []).append({x: np.frombuffer(r[x], t) for x, t in kinds.items()})
        texts += r["held"]
        langs += [r["lang"]] * len(r["held"])
    models = LanguageModels(fitted)
    if models.names:
        models.calibrate(texts, langs)
    return models


def identified(models: LanguageModels, text: str | Column, df: DataFrame) -> Column:
    """Struct of ``lang`` (``und`` without a letter), ``score`` (0 to 1), ``entropy`` and ``accepted`` for each text."""
    shared = df.sparkSession.sparkContext.broadcast(vars(models))

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = LanguageModels.__new__(LanguageModels)
        vars(own).update(shared.value)
        for texts in batches:
            yield own.predict(texts.tolist())

    return F.pandas_udf(predict, "lang string, score double, entropy double, accepted boolean")(text)

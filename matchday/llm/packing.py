"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchday.llm.staging import staged, with_positions

#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 500_000
#: Words looked up at once.
TOGETHER = 200_000


#: Letters that no normal form joins or splits and whose case changes alone; and marks but ' and |, which have rules.
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-į"
_PLAIN = re.compile(rf"[{_LETTER}0-9!-&(-/:-@\[-`{{}}~]+")
_PART = re.compile(rf"[{_LETTER}]+|[0-9]|[^\n{_LETTER}0-9]+")


class WordIds(dict):
    """Token ids of words, as the bytes of little-endian 32-bit numbers.

    For a tokenizer that drops white space and lowers case, a text's ids are
    those of its words in order.  Words of plain letters, digits and marks are
    encoded many at a time by merge ranks, the others one by one by the tokenizer.
    """

    def __init__(self, vocabulary: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(vocabulary)
        ends = "</w>"
        # A byte's printable form in the vocabulary; a line feed stands for the end of a part.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        symbols = {chr(b if b in printable else next(others)): b for b in range(256)}
        ranks = {}
        for token, i in json.loads(vocabulary)["model"]["vocab"].items():
            core = token.removesuffix(ends)
            if all(c in symbols for c in core) and not token.startswith("<|"):
                ranks[bytes(symbols[c] for c in core) + (b"\n" if core != token else b"")] = i
        self.coder = tiktoken.Encoding("parts", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self.mark = ranks[b"\x01\n"]

    def add(self, words: set[str]) -> None:
        """Learn the ids of words that are not yet known."""
        plain = []
        for w in words:
            if _PLAIN.fullmatch(w):
                plain.append(w)
            else:
                self[w] = np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes()
        if plain:
            ids = np.asarray(self.coder.encode_to_numpy(_PART.sub(r"\g<0>\n", "\n\x01\n".join(plain).lower() + "\n\x01")), "<u4")
            cuts = (4 * np.flatnonzero(ids == self.mark)).tolist()
            data = ids.tobytes()
            self.update((w, data[a:b]) for w, a, b in zip(plain, [0, *(c + 4 for c in cuts)], cuts))

    def texts(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text; a null text has none."""
        held, size = [], 0
        for text in texts:
            held.append((text or "").replace("\n", " ").split(" "))
            size += len(held[-1])
            if size > TOGETHER:
                yield from self._joined(held)
                held, size = [], 0
        yield from self._joined(held)

    def _joined(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self) > REMEMBERED:
            self.clear()
            self[""] = b""
        self.add(set().union(*texts) - self.keys())
        return (b"".join(map(self.__getitem__, words)) for words in texts)


PIECES = "piece int, start long, length long, ids_crc32 long"


def tokenized(
    docs: DataFrame, vocabulary: str, key: str = "doc_id", size: int = 4096, end_id: int = 1, with_ids: bool = True
) -> DataFrame:
    """Pieces of at most ``size`` token ids of every document's whole text.

    ``vocabulary`` is the path of a tokenizer file whose tokenizer drops white
    space.  A document's ids end with ``end_id``; only documents longer than ``size`` are cut.
    Returns ``key``, piece (from 0), start (ids before it), length, ids_crc32
    (unsigned, over little-endian 32-bit ids) and, if wanted, the ids.  A null
    text counts as empty and gives the end id alone; repeated rows stay apart.
    """
    with open(vocabulary, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    key_type = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(shared.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            found = [[], [], [], [], [], []]
            for row, ids in enumerate(words.texts(x.as_py() for x in batch.column(1))):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[start : start + 4 * size]
                    for column, x in zip(found, (row, piece, start // 4, len(part) // 4, zlib.crc32(part), part), strict=True):
                        column.append(x)
            arrays = [batch.column(0).take(pa.array(found[0], pa.int64())), pa.array(found[1], pa.int32())]
            arrays += [pa.array(x, pa.int64()) for x in found[2:5]]
            names = [key, "piece", "start", "length", "ids_crc32"]
            if with_ids:
                flat = pa.array(np.frombuffer(b"".join(found[5]), "<u4").astype(np.int32))
                arrays.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *found[3]]), pa.int32()), flat))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    schema = f"`{key}` {key_type}, {PIECES}" + (", ids array<int>" if with_ids else "")
    return docs.select(key, F.col("text").cast("string").alias("text")).mapInArrow(cut, schema)


def _largest(lengths: list[int], left: Counter, limit: int) -> int:
    """The largest length up to ``limit`` of which documents are left; 0 if there is none."""
    i = bisect_right(lengths, limit)
    while i and left[lengths[i - 1]] <= 0:
        i -= 1
    return lengths[i - 1] if i else 0


def _tighter_pair(lengths: list[int], left: Counter, gap: int, least: int) -> tuple[int, int] | None:
    """The two lengths left whose sum is the largest up to ``gap``, if above ``least``."""
    sizes = np.array([x for x in lengths[: bisect_right(lengths, gap)] if left[x] > 0])
    if not len(sizes):
        return None
    mate = np.searchsorted(sizes, gap - sizes, side="right") - 1
    alone = (mate >= 0) & (sizes[mate] == sizes) & np.array([left[x] < 2 for x in sizes.tolist()])
    mate = np.where(alone, mate - 1, mate)
    sums = np.where(mate >= 0, sizes + sizes[mate], 0)
    best = int(sums.argmax())
    return (int(sizes[best]), int(sizes[mate[best]])) if sums[best] > least else None


def packing_plan(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """How to fill sequences with ``counts`` documents of each length: (number of sequences, lengths in each).

    Best-two-fit: a sequence starts with the largest document left and takes
    the largest that fits until none does; then its smallest document gives way
    to two others if they fill the gap more tightly.  A filling is repeated as
    often as the documents left allow, so the work depends on the number of lengths only.
    """
    left = Counter(counts)
    lengths = sorted(x for x, n in counts.items() if n > 0)
    plan = []
    while lengths:
        if left[lengths[-1]] <= 0:
            lengths.pop()
            continue
        items, gap = [], size
        while x := _largest(lengths, left, gap):
            items.append(x)
            left[x] -= 1
            gap -= x
        if gap and len(items) > 1 and (pair := _tighter_pair(lengths, left, gap + items[-1], items[-1])):
            left[items.pop()] += 1
            items += pair
            left.subtract(pair)
        used = Counter(items)
        times = 1 + min(left[x] // n for x, n in used.items())
        for x, n in used.items():
            left[x] -= n * (times - 1)
        plan.append((times, items))
    return plan


def packed(pieces: DataFrame, order: list[str], size: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``size``, in few sequences of ``size``.

    Only the number of rows of each length goes to the driver, at most ``size``
    numbers.  ``order`` tells rows of one length apart; rows equal in it are
    interchangeable.  ``pieces`` is read twice and should be stored.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    firsts, bases, offsets, begins = [], [], [], Counter()
    base = 0
    for times, items in packing_plan(counts, size):
        offset = 0
        for x in items:
            # The next ``times`` rows of this length go to the same offset of successive sequences.
            firsts.append(x << 44 | begins[x])
            bases.append(base - begins[x])
            offsets.append(offset)
            begins[x] += times
            offset += x
        base += times
    at = np.argsort(np.array(firsts, np.int64))
    shared = pieces.sparkSession.sparkContext.broadcast(
        [np.array(x, np.int64)[at] for x in (firsts, bases, offsets)]
    )

    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        first, base, offset = shared.value
        lengths, ranks = lengths.to_numpy(np.int64), ranks.to_numpy(np.int64)
        i = np.searchsorted(first, lengths << 44 | ranks, side="right") - 1
        return pd.DataFrame({"sequence_id": base[i] + ranks, "offset": offset[i]})

    ranked = with_positions(pieces, ["length"], order, "_rank")
    placed = ranked.withColumn("_at", F.pandas_udf(place, "sequence_id long, offset long")("length", "_rank"))
    keep = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*keep, "_at.sequence_id", "_at.offset")


def sequences(placed: DataFrame) -> DataFrame:
    """The token ids of every packed sequence, from rows with their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(docs: DataFrame, vocabulary: str, size: int = 4096) -> DataFrame:
    """Every document's pieces with their sequence and offset; an empty table gives an empty result."""
    pieces = staged(tokenized(docs, vocabulary, size=size, with_ids=False), "pieces")
    return packed(pieces, ["doc_id", "piece", "ids_crc32"], size)

"""Token ids of whole texts by byte-pair ranks, and the bytes that ids stand for."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the rank files expect texts to be split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that a text is encoded in at a time, about.
SPAN = 100_000
#: Texts that a task encodes before it passes their ids on.
ROWS = 256
#: White space as the pattern's \s knows it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs of white space that the pattern matcher may not hold on its stack.
_LONG_RUN = re.compile(f"[{_SPACE}]{{10000,}}")
#: No match of the pattern goes on from a letter or digit to white space or a mark.
_SAFE = re.compile(rf"[^\W_](?=[{_SPACE}!-/:-@\[-`{{-~、。，])")


def spans(text: str) -> Iterator[tuple[str, bool]]:
    """Cut a long text where a match of the pattern always ends.

    Yields each part and whether it is a single match, as a long run of white
    space is but for its last character, which goes with what follows.
    """
    at = 0
    for run in [*_LONG_RUN.finditer(text), None] if len(text) > 10_000 else [None]:
        end = run.start() if run else len(text)
        while end - at > SPAN and (cut := _SAFE.search(text, at + SPAN, end)):
            yield text[at : cut.end()], False
            at = cut.end()
        if end > at:
            yield text[at:end], False
        if run:
            at = run.end() - (run.end() < len(text))
            yield text[end:at], True


class BytePairs:
    """Encoder and decoder for the lines of a rank file (base64 of a token's bytes, its rank)."""

    def __init__(self, ranks: bytes):
        known = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        make = lambda name, pattern: tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=known, special_tokens={})
        self.split, self.whole = make("split", PATTERN), make("whole", r"(?s).+")

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text without special tokens."""
        found = [(self.whole if single else self.split).encode_to_numpy(part, disallowed_special=()) for part, single in spans(text)]
        return found[0] if len(found) == 1 else np.concatenate(found) if found else np.zeros(0, np.uint32)

    def decode(self, ids: list[int]) -> bytes:
        """The exact bytes of the tokens, which need not be valid UTF-8."""
        return self.split.decode_bytes(ids)


def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same values in arrays of at most ``ROWS``, so that a task holds the ids of few texts at a time."""
    for batch in batches:
        for a in range(0, max(len(batch), 1), ROWS):
            yield batch[a : a + ROWS]


class ByteCoder:
    """Column functions that encode and decode with the rank file at ``path``, which only the driver reads."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as f:
            self.ranks = spark.sparkContext.broadcast(f.read())

    def ids(self, text: str | Column) -> Column:
        """Token ids of each whole text; a null or empty text has none."""
        ranks = self.ranks

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coder = BytePairs(ranks.value)
            for texts in parts(batches):
                found = [coder.encode(t.as_py() or "") for t in texts]
                flat = np.concatenate([np.zeros(0, np.uint32), *found]).view(np.int32)
                yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(flat))

        return F.arrow_udf(encode, "array<int>")(text)

    def decoded(self, ids: str | Column) -> Column:
        """Bytes of each list of token ids, as binary; no ids give no bytes."""
        ranks = self.ranks

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coder = BytePairs(ranks.value)
            for lists in parts(batches):
                yield pa.array([coder.decode(x.as_py() or []) for x in lists], pa.binary())

        return F.arrow_udf(decode, "binary")(ids)

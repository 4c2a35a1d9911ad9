"""Allow and block rules for URLs, matched all at once by a bit-parallel automaton.

Rules are wildcard patterns over a canonical URL.  Every position of every
pattern is one bit in a row of 64-bit words; a byte of the URL moves all
patterns on with a shift, an AND and an OR (Shift-And), for all URLs of a batch
together.  The time per URL depends on its length and the words of bits, not
on which rules match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeed.llm import text as T

ONE = np.uint64(1)


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``.

    In both, ``?`` stands for any byte, ``*`` for any run without a slash and
    ``**`` for any run.
    """

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


class Automaton:
    """Shift-And masks of many patterns: ``move[c]`` lets a byte advance, ``stay[c]`` keeps a wildcard open."""

    def __init__(self, patterns: list[str]):
        steps, stars, self.ends, starts, at = [], [], [], [], 0
        for pattern in patterns:
            starts.append(at)
            raw, i = pattern.encode(), 0
            while i < len(raw):
                if raw[i] == 42:
                    deep = raw[i:i + 2] == b"**"
                    stars.append((at, deep))
                    i += 1 + deep
                    continue
                at += 1
                steps.append((at, raw[i]))
                i += 1
            self.ends.append(at)
            at += 1
        words = at // 64 + 1
        self.move, self.stay = np.zeros((2, 256, words), np.uint64)
        self.first = np.zeros(words, np.uint64)
        bit = lambda p: (p // 64, ONE << np.uint64(p % 64))
        for p in starts:
            self.first[bit(p)[0]] |= bit(p)[1]
        for p, c in steps:
            self.move[slice(None) if c == 63 else c, bit(p)[0]] |= bit(p)[1]
        for p, deep in stars:
            self.stay[:, bit(p)[0]] |= bit(p)[1]
            if not deep:
                self.stay[47, bit(p)[0]] &= ~bit(p)[1]

    def matches(self, column: pa.Array) -> np.ndarray:
        """A row of booleans for each text: which patterns match it from end to end."""
        data, offsets = T.text_bytes(column)
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")
        state = np.tile(self.first, (len(length), 1))
        begin, longest_first = offsets[:-1][order], length[order]
        for i in range(longest_first[0] if len(length) else 0):
            live = np.searchsorted(-longest_first, -i, side="left")
            c, now = data[begin[:live] + i], state[:live]
            on = now << ONE
            on[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (on & self.move[c]) | (now & self.stay[c])
        ends = np.array(self.ends, np.int64)
        out = np.empty((len(length), len(ends)), bool)
        out[order] = (state[:, ends // 64] >> (ends % 64).astype(np.uint64)) & ONE
        return out


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for the column ``url``.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, A-Z in lower case; the path goes on to ``?``, ``#`` or the end.  Both
    are empty for null and for texts without ``://``.  The longest matching
    rule decides, of equally long ones the first by text; without one ``rule``
    is null and the verdict ``otherwise``.  Input columns with the names of
    the new ones are replaced.
    """
    if not rules:
        rules = [Rule(otherwise, "\x00", "\x00")]
    ranked = sorted(rules, key=lambda r: (-len(r.text), r.text))
    automaton = Automaton([f"*.{r.host}{r.path}**" for r in ranked])
    texts, verdicts = pa.array([r.text for r in ranked]), pa.array([*(r.verdict for r in ranked), otherwise])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            hit = automaton.matches(b.column("canonical"))
            some, best = hit.any(axis=1), hit.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [b.column("row"), b.column("host"), b.column("path"), texts.take(pa.array(best, mask=~some)),
                 verdicts.take(pa.array(np.where(some, best, len(ranked))))], ["row", "host", "path", "rule", "verdict"])

    new = ["host", "path", "rule", "verdict"]
    columns = [c for c in pages.columns if c.lower() not in new]
    part = lambda k: F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = pages.select(F.struct(*columns).alias("row"), host.alias("host"), part(2).alias("path")).withColumn(
        "canonical", F.concat(F.lit("."), "host", "path"))
    return split.mapInArrow(run, f"row {split.schema['row'].dataType.simpleString()}, host string, path string, "
                                 "rule string, verdict string").select("row.*", *new)

"""Document quality from lines: a linear-chain conditional random field calls each line good or bad.

What counts for a line are its own features, those of its neighbours, and the
labels beside it.  The forward-backward pass gives every line its probability
of being good; their mean, weighted by length, is the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tidyfeed.llm import text as T

_KINDS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "stop": b".,;:", "mark": b"!?\"'()-",
          "sign": b"#$%&*+/<=>@[\\]^_`{|}~", "space": b" \t\r\x0b\x0c", "other": range(128, 256)}
_TABLE = np.zeros(256, np.uint8)
for _k, _of in enumerate(_KINDS.values()):
    _TABLE[list(_of)] = _k + 1


class LineModel(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    #: Score of a label after a label, bad before good.
    steps: np.ndarray


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line, and the first line of each text; an empty text is one empty line."""
    data, offsets = T.text_bytes(column)
    breaks = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    # A break at the very end of a text opens no line of the next one.
    end = np.sort(np.concatenate([offsets[1:], breaks]))
    first = np.searchsorted(np.sort(np.concatenate([np.arange(len(column)), np.searchsorted(offsets, breaks, side="right") - 1])),
                            np.arange(len(column) + 1))
    length = end - begin
    share = []
    for k in range(1, len(_KINDS) + 1):
        total = np.concatenate([[0], np.cumsum(_TABLE[data] == k)])
        share.append((total[end] - total[begin]) / np.maximum(length, 1))
    w = T.words(column)
    h = T.word_hashes(w)
    lo, hi = np.searchsorted(w.start, begin), np.searchsorted(w.start, end)
    words = np.maximum(hi - lo, 1)
    line = np.repeat(np.arange(len(begin)), hi - lo)
    # A repeated word leaves equal neighbours once a line's words are sorted.
    order = np.lexsort((h[:len(line)], line))
    again = np.concatenate([[False], (h[order][1:] == h[order][:-1]) & (line[order][1:] == line[order][:-1])]) if len(line) else line
    repeats = np.bincount(line[order], weights=again, minlength=len(begin)) / words
    width = np.bincount(line, weights=(w.end - w.start)[:len(line)], minlength=len(begin)) / words
    own = np.column_stack([*share, repeats, np.log1p(width), np.log1p(length), np.log1p(hi - lo), length == 0])
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first[:-1]], after[first[1:] - 1] = own[first[:-1]], own[first[1:] - 1]
    return np.column_stack([own, before, after]), length + 1.0, first


def line_marginals(good: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Probability of each line to be good, of each pair of labels side by side (summed), and the log of the partition sum.

    ``good`` is the score of the label good over bad.  All texts advance
    together, the longest first, so a step costs one operation for all.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    own = np.exp(np.column_stack([-np.logaddexp(0, good), -np.logaddexp(0, -good)]))
    jump = np.exp(steps)
    ahead, back, scale = np.empty_like(own), np.ones_like(own), np.ones(len(own))
    live = [np.searchsorted(-size, -i, side="left") for i in range(size[0] if len(size) else 0)]
    for i, n in enumerate(live):
        at = begin[:n] + i
        now = own[at] * (ahead[at - 1] @ jump) if i else own[at]
        scale[at] = now.sum(axis=1)
        ahead[at] = now / scale[at][:, None]
    pairs = np.zeros((2, 2))
    for i in range(len(live) - 1, 0, -1):
        at = begin[:live[i]] + i
        right = own[at] * back[at] / scale[at][:, None]
        pairs += ahead[at - 1].T @ right * jump
        back[at - 1] = right @ jump.T
    return (ahead * back)[:, 1], pairs, float(np.log(scale).sum() + np.logaddexp(0, good).sum())


def learn_line_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 3000, rounds: int = 150) -> LineModel:
    """A model from ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs``: every line takes its document's label.

    Learns on at most ``most_rows`` labelled documents, those with the smallest
    hash of their id; their line features come to the driver.  Without any, the
    model calls every line as good as bad.
    """
    chosen = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in T.pieces(batches, "text"):
            x, _, first = line_features(b.column("text"))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("quality"), pa.array(
                [x[i:j].astype(np.float32).tobytes() for i, j in zip(first[:-1], first[1:], strict=True)], pa.binary())],
                ["doc_id", "quality", "lines"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(
        run, f"doc_id {kind}, quality int, lines binary").toPandas().sort_values("doc_id")
    wide = line_features(pa.array([""]))[0].shape[1]
    if not len(rows):
        return LineModel(np.zeros(wide), np.ones(wide), np.zeros(wide + 1), np.zeros((2, 2)))
    each = [np.frombuffer(v, np.float32).reshape(-1, wide) for v in rows["lines"]]
    first = np.concatenate([[0], np.cumsum([len(v) for v in each])])
    x = np.concatenate(each).astype(float)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = np.column_stack([((x - mean) / spread).clip(-8, 8), np.ones(len(x))])
    y = np.repeat(rows["quality"].to_numpy(float), np.diff(first))
    same = np.zeros((2, 2))
    for k in (0, 1):
        same[k, k] = (np.diff(first)[rows["quality"] == k] - 1).sum()
    # Adam on the mean log-likelihood of the label chains, with a small penalty on large weights.
    theta = np.zeros(wide + 5)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, rounds + 1):
        p, pairs, _ = line_marginals(x @ theta[:-4], first, theta[-4:].reshape(2, 2))
        slope = np.concatenate([x.T @ (y - p), (same - pairs).ravel()]) / len(x) - 1e-3 * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        theta += 0.1 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return LineModel(mean, spread, theta[:-4], theta[-4:].reshape(2, 2))


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` with ``score``, the length-weighted share of good lines in ``text`` (0 to 1).

    Looks at whole texts and at nothing else.  A null or empty text is one
    empty line.  An input column named ``score`` is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in T.pieces(batches, "text"):
            x, length, first = line_features(b.column("text"))
            good = ((x - model.mean) / model.spread).clip(-8, 8) @ model.weights[:-1] + model.weights[-1]
            p, _, _ = line_marginals(good, first, model.steps)
            score = np.add.reduceat(p * length, first[:-1]) / np.add.reduceat(length, first[:-1])
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(score.clip(0, 1))], [*b.schema.names, "score"])

    own = docs.select(*[c for c in docs.columns if c.lower() != "score"])
    return own.mapInArrow(run, StructType([*own.schema.fields]).add("score", DoubleType()))

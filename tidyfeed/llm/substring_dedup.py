"""Passages that occur more than once, found by super-k-mer partitioning and cut out.

A passage is a window of consecutive words.  The smallest hash among a
window's five-word runs is its minimiser; neighbouring windows mostly share
it, so they travel together as one packed string to the bucket the minimiser
names.  Equal windows have equal minimisers and meet in one bucket, where
sorting counts them.  The marks come back by a hash of the packed string, not
by document, so copies of a text are looked up and never listed.

Word runs that very many documents share (a licence line, a greeting) are put
last in the order of minimisers.  They are found on a bounded sample, which
only decides how the work is dealt out: any order gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeed.llm import text as T

RUN = 5
#: Windows of one packed string; its marks are the bits of a 64-bit integer.
MOST_WINDOWS = 32
#: Runs above this hash are minimisers of so few windows that they cannot crowd a bucket.
LOW = np.uint64(1 << 61)


def _minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values, by doubling."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _packed(w: T.Words, h: np.ndarray, window: int, common: np.ndarray):
    """Runs of windows with one minimiser: first word, end word, and the minimiser."""
    size = min(RUN, window)
    if len(h) < window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    runs = T.window_hashes(h, size)
    if len(common):
        low = np.flatnonzero(runs < LOW)
        runs[low[np.isin(runs[low], common)]] |= np.uint64(1 << 63)
    least = _minimum(runs, window - size + 1)
    count = np.maximum(np.diff(w.first) - window + 1, 0)
    at = np.arange(count.sum()) + np.repeat(w.first[:-1] - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
    if not len(at):
        return at, at, np.zeros(0, np.uint64)
    new = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(least[at].view(np.int64)) != 0)])
    begun = np.flatnonzero(new)
    place = np.arange(len(at)) - np.repeat(begun, np.diff([*begun, len(at)]))
    cut = np.flatnonzero(place % MOST_WINDOWS == 0)
    last = np.concatenate([cut[1:], [len(at)]]) - 1
    return at[cut], at[last] + window, least[at[cut]]


def _common_runs(docs: DataFrame, sample_docs: int, rows: int, least: int) -> np.ndarray:
    """Hashes of word runs that at least ``least`` of about ``sample_docs`` documents share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in T.pieces(batches, "text"):
            w = T.words(b.column("text"))
            runs = T.window_hashes(T.word_hashes(w), RUN)
            own = [np.unique(x[x < LOW]) for x in (runs[lo:max(lo, hi - RUN + 1)] for lo, hi in zip(w.first[:-1], w.first[1:], strict=True))]
            found, times = np.unique(np.concatenate(own), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["run", "times"])

    sample = docs.select("text") if rows <= sample_docs else docs.select("text").sample(sample_docs / rows, seed=7)
    found = sample.mapInArrow(run, "run long, times long").groupBy("run").agg(F.sum("times").alias("n")).where(
        F.col("n") >= least).select("run").toPandas()
    return np.sort(found["run"].to_numpy(np.int64).view(np.uint64))


def _pack(window: int, common: np.ndarray, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in T.pieces(batches, "text", 8 << 20):
            w = T.words(b.column("text"))
            h = T.word_hashes(w)
            begin, end, least = _packed(w, h, window, common)
            if not len(begin):
                continue
            # One copy of a string is enough, or two if the piece holds more.
            code, _ = T.span_hashes(h, begin, end)
            order = np.argsort(code, kind="stable")
            same = np.concatenate([[False], code[order][1:] == code[order][:-1]])
            third = same & np.concatenate([[False], same[:-1]])
            keep = order[~third]
            bucket = (T.mix(least[keep]) % np.uint64(buckets)).astype(np.int64)
            keep, bucket = keep[np.argsort(bucket, kind="stable")], np.sort(bucket)
            # Words one space apart.
            gap = (w.end < len(w.data)) & T.SPACES[w.data[np.minimum(w.end, len(w.data) - 1)]]
            plain = ~T.SPACES[w.data]
            plain[w.end[gap]] = True
            flat = w.data[plain]
            flat[T.SPACES[flat]] = 32
            flat = flat.tobytes()
            length = w.end - w.start
            start = np.concatenate([[0], np.cumsum(length + gap)])
            lo, hi = start[begin[keep]].tolist(), (start[end[keep] - 1] + length[end[keep] - 1]).tolist()
            edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)).tolist()
            codec = pa.Codec("zstd", 6)
            blobs, sizes = [], []
            for x, y in zip(edges[:-1], edges[1:], strict=True):
                blob = b"\n".join([flat[i:j] for i, j in zip(lo[x:y], hi[x:y], strict=True)])
                sizes.append(len(blob))
                blobs.append(codec.compress(blob, asbytes=True))
            yield pa.RecordBatch.from_arrays([pa.array(bucket[edges[:-1]]), pa.array(sizes, pa.int64()),
                                              pa.array(blobs, pa.binary())], ["bucket", "size", "packed"])
    return run


def _count(window: int):
    def run(table: pa.Table) -> pa.Table:
        codec = pa.Codec("zstd")
        lines = []
        for size, blob in zip(table.column("size").to_pylist(), table.column("packed"), strict=True):
            lines += codec.decompress(blob.as_buffer(), size, asbytes=True).split(b"\n")
        w = T.words(pa.array(lines, pa.large_binary()).cast(pa.large_string()))
        del lines
        h = T.word_hashes(w)
        count = np.diff(w.first) - window + 1
        row = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        at = w.first[:-1][row] + place
        one, two = T.span_hashes(h, at, at + window)
        order = np.argsort(one)
        if ((one[order][1:] == one[order][:-1]) & (two[order][1:] != two[order][:-1])).any():
            order = np.lexsort((two, one))
        equal = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
        again = np.zeros(len(row), bool)
        again[order[1:][equal]] = True
        again[order[:-1][equal]] = True
        marks = np.zeros(len(count), np.int64)
        np.bitwise_or.at(marks, row[again], np.int64(1) << place[again])
        d1, d2 = T.span_hashes(h, w.first[:-1], w.first[1:])
        hit = np.flatnonzero(marks)
        hit = hit[np.unique(d1[hit], return_index=True)[1]]
        return pa.table({"d1": d1[hit].view(np.int64), "d2": d2[hit].view(np.int64), "marks": marks[hit]})
    return run


def _strings(window: int, common: np.ndarray):
    """Where each packed string lies: document key, first word, and the string's hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in T.pieces(batches, "text", 8 << 20):
            w = T.words(b.column("text"))
            h = T.word_hashes(w)
            begin, end, _ = _packed(w, h, window, common)
            doc = np.searchsorted(w.first, begin, side="right") - 1
            d1, d2 = T.span_hashes(h, begin, end)
            yield pa.RecordBatch.from_arrays(
                [b.column("id").take(pa.array(doc)), b.column("code").take(pa.array(doc)), pa.array(begin - w.first[doc]),
                 pa.array(d1.view(np.int64)), pa.array(d2.view(np.int64))], ["id", "code", "at", "d1", "d2"])
    return run


def _cut(window: int):
    """Texts without the marked words; white space before the next kept word stays as it was."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in T.pieces(batches, "text", 8 << 20):
            w = T.words(b.column("text"))
            _, offsets = T.text_bytes(b.column("text"))
            texts, gone = b.column("text").to_pylist(), []
            for i, found in enumerate(b.column("found")):
                if not found.is_valid:
                    gone.append(0)
                    continue
                n, first = w.first[i + 1] - w.first[i], w.first[i]
                at = found.values.field("at").to_numpy()
                bits = np.unpackbits(found.values.field("marks").to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8),
                                     axis=1, bitorder="little")
                string, place = np.nonzero(bits)
                begin = np.unique(at[string] + place)
                cover = np.bincount(begin, minlength=n + 1) - np.bincount(begin + window, minlength=n + 1)
                out = np.cumsum(cover[:n]) > 0
                gone.append(int(out.sum()))
                edges = np.flatnonzero(np.diff(out, prepend=True, append=True))
                texts[i] = b"".join(
                    w.data[w.start[first + x]:w.start[first + y] if y < n else offsets[i + 1]].tobytes()
                    for x, y in zip(edges[::2], edges[1::2], strict=True)).decode()
            yield pa.RecordBatch.from_arrays([b.column("row"), pa.array(texts, pa.string()), pa.array(np.diff(w.first)),
                                              pa.array(gone, pa.int64())], ["row", "text", "n_words", "n_removed"])
    return run


def cut_repeated_passages(docs: DataFrame, window: int = 35, sample_docs: int = 20_000,
                          bucket_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` with every repeated passage cut from ``text``, plus ``n_words`` and ``n_removed``.

    A word goes if any ``window`` consecutive words that cover it also start
    somewhere else, in the same text or another; all occurrences go, judged on
    the texts as given.  Words are compared exactly as written; white space
    does not count.  Texts shorter than a window stay whole, null texts stay
    null with zero words.  Rows may repeat and ids may be null: each row is a
    document of its own.  Input columns named ``n_words`` or ``n_removed`` are
    replaced.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    common = _common_runs(docs, sample_docs, rows, max(20, min(rows, sample_docs) // 1000))
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 3 * size // bucket_bytes)

    marks = docs.select("text").mapInArrow(
        _pack(window, common, buckets), "bucket long, size long, packed binary").groupBy("bucket").applyInArrow(
        _count(window), "d1 long, d2 long, marks long")
    keyed = [F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("code")]
    found = docs.select(*keyed, "text").mapInArrow(
        _strings(window, common), "id long, code long, at long, d1 long, d2 long").join(marks, ["d1", "d2"]).groupBy(
        "id", "code").agg(F.collect_list(F.struct("at", "marks")).alias("found"))
    rest = F.struct(*[F.col(c) for c in columns if c != "text"])
    whole = docs.select(rest.alias("row"), "text", *keyed).join(found, ["id", "code"], "left").select("row", "text", "found")
    kind = whole.schema["row"].dataType.simpleString()
    cut = whole.mapInArrow(_cut(window), f"row {kind}, text string, n_words long, n_removed long")
    return cut.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns], "n_words", "n_removed")

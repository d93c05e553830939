"""Removes passages that repeat, found by winnowing over word hashes.

A passage is a run of at least ``least_words`` words; it may start and end inside a
line.  Every window of that many words has a mark, the smallest hash of the shorter
runs inside it, so equal windows have equal marks (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003).  Neighbouring windows with their mark in the same place form a
stretch, and only stretches are stored.  A stretch that occurs again is a repeat as
a whole.  Where stretches share a mark but differ, a passage begins or ends between
their words, and their windows are compared one by one, which extends each match to
its first and last word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.llm.storage import stored, written

LEAST_WORDS = 50
# Texts are hashed together up to about this many bytes.
PART_BYTES = 1 << 18
# Bits that say which stretches to compare window by window.  Two stretches may share
# a bit; that costs time, but finds nothing false.
PLACES = 1 << 27

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256).astype(np.uint64)
_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
# White space beyond ASCII, in UTF-8.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_bounds(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the UTF-8 ``data`` starts and ends; no word crosses one of the ``cuts``."""
    space = _SPACE[data]
    if data.size and data.max() >= 0xC2:
        raw = data.tobytes()
        for wide in _WIDE_SPACES:
            at = raw.find(wide)
            while at >= 0:
                space[at : at + len(wide)] = True
                at = raw.find(wide, at + len(wide))
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = space[1:] != space[:-1]
    edge[cuts] = True
    edges = np.flatnonzero(edge)
    words = ~space[edges[:-1]]
    return edges[:-1][words], edges[1:][words]


class _Words:
    """The words of several texts in a row, with hashes of any run of them."""

    def __init__(self, texts: pa.Array):
        texts = texts.fill_null("").cast(pa.large_string())
        cuts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[cuts[0] : cuts[-1]]
        cuts = cuts - cuts[0]
        starts, ends = word_bounds(data, cuts)
        # Number of the first word of each text, and of all words at the end.
        self.firsts = np.searchsorted(starts, cuts)
        sizes = ends - starts
        self.count = len(starts)
        # Each byte of a word counts by its place in the word.
        before = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(before, sizes)
        values = _BYTES[data[place + np.repeat(starts, sizes)]] * _powers(_BASE, int(sizes.max(initial=0)))[place]
        hashes = _mixed(np.add.reduceat(values, before)) if self.count else values
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, self.count), dtype=np.uint64)])
        self.back = _powers(_INVERSE, self.count)

    def runs(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words from ``first`` up to but not including ``end``."""
        return _mixed((self.sums[end] - self.sums[first]) * self.back[first])


def _stretches(words: _Words, least_words: int) -> tuple[np.ndarray, ...]:
    """Text number, mark, first word and last window of each stretch, words numbered over all texts."""
    short = max(1, least_words // 3)
    width = least_words - short + 1
    starts = np.arange(max(0, words.count - short + 1))
    marks = words.runs(starts, starts + short)
    # The upper half of a hash and the place of its run, so that the first of equals is the smallest.
    lowest = (marks & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    size = 1
    while size < width:
        step = min(size, width - size)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        size += step
    text = np.repeat(np.arange(len(words.firsts) - 1), np.diff(words.firsts))[: len(lowest)]
    windows = np.flatnonzero(np.arange(len(lowest)) + least_words <= words.firsts[text + 1])
    places = (lowest[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(windows) + 1, bool)
    new[1:-1] = (places[1:] != places[:-1]) | (np.diff(windows) > 1)
    begin = np.flatnonzero(new)
    first, last = windows[begin[:-1]], windows[begin[1:] - 1] if len(windows) else windows
    return text[first], marks[places[begin[:-1]]], first, last


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = max(1, PART_BYTES * batch.num_rows // max(1, batch.column(1).nbytes))
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def _stored_stretches(least_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            words = _Words(part.column(1))
            text, marks, first, last = _stretches(words, least_words)
            end = last + least_words
            columns = [
                part.column(0).take(pa.array(text)),
                pa.array(marks.view(np.int64)),
                pa.array(words.runs(first, end).view(np.int64)),
                pa.array((first - words.firsts[text]).astype(np.int32)),
                pa.array((end - 1 - words.firsts[text]).astype(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "mark", "whole", "first", "last"])

    return cut


def _chosen_windows(least_words: int, chosen) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(chosen.value, np.uint8)
        for part in _parts(batches):
            words = _Words(part.column(1))
            text, _, first, last = _stretches(words, least_words)
            doc_ids = part.column(0).to_numpy(zero_copy_only=False)
            bit = (doc_ids[text] % PLACES * 1_000_003 + first - words.firsts[text]) % PLACES
            found = np.flatnonzero(bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
            sizes = last[found] - first[found] + 1
            windows = np.arange(sizes.sum()) + np.repeat(first[found] - np.cumsum(sizes) + sizes, sizes)
            text = np.repeat(text[found], sizes)
            begin = windows - words.firsts[text]
            columns = [
                pa.array(doc_ids[text], pa.int64()),
                pa.array(words.runs(windows, windows + least_words).view(np.int64)),
                pa.array(begin.astype(np.int32)),
                pa.array((begin + least_words - 1).astype(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "whole", "first", "last"])

    return cut


def _bitmap(places: DataFrame) -> bytes | None:
    """One bit for each place (``doc_id``, ``first``), or None if there are no places."""
    bit = F.pmod(F.pmod("doc_id", F.lit(PLACES)) * 1_000_003 + F.col("first"), F.lit(PLACES)) + 1
    rows = (
        places.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("bit"))
        .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    )
    bits = bytearray(PLACES // 8)
    for row in rows:
        start = (row["bucket"] - 1) * len(row["bits"])
        bits[start : start + len(row["bits"])] = row["bits"]
    return bytes(bits) if rows else None


def _may_repeat(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """``docs`` with the column ``_may_repeat``: false only for documents that ``marked`` lacks.

    One bit stands for each id, or for several in a very large table, so what the
    executors get has a fixed size at most, and no text has to be shuffled for this.
    """
    bit = F.pmod("doc_id", F.lit(PLACES)) + 1
    bucket, place = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    bits = marked.select(bucket.alias("_bucket"), place.alias("_place")).groupBy("_bucket").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return docs.join(F.broadcast(bits), bucket == F.col("_bucket"), "left").withColumn("_may_repeat", found).drop("_bucket", "_bits")


def _later(runs: DataFrame, origins: DataFrame, least_words: int) -> DataFrame:
    """The ``runs`` that are not the first of their kind."""
    found = runs.join(origins, "whole").where(F.struct("doc_id", "first") != F.col("origin"))
    # A passage that runs into its own repeat keeps the words of its first window.
    same = F.col("doc_id") == F.col("origin.doc_id")
    start = F.when(same, F.greatest("first", F.col("origin.first") + least_words)).otherwise(F.col("first"))
    return found.select("doc_id", start.alias("first"), "last").where("first <= last")


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Word ranges that repeat an earlier passage: ``doc_id``, ``first`` and ``last``.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same one.  Words are counted from 0, and ranges may overlap.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    stretches = written(rows.mapInArrow(_stored_stretches(least_words), "doc_id long, mark long, whole long, first int, last int"))
    again = (
        stretches.groupBy("mark").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("differ"))
        .where("n > 1").select("mark", "differ")
    )
    matched = written(stretches.join(stored(again), "mark").drop("mark"))
    first = F.min(F.struct("doc_id", "first")).alias("origin")
    origins = stored(matched.groupBy("whole").agg(first, F.count("*").alias("n"), F.first("differ").alias("differ")))
    whole = _later(matched.drop("differ"), origins.where("n > 1").select("whole", "origin"), least_words)
    bits = _bitmap(origins.where("differ").select("origin.*"))
    if bits is None:
        return whole
    chosen = docs.sparkSession.sparkContext.broadcast(bits)
    windows = written(rows.mapInArrow(_chosen_windows(least_words, chosen), "doc_id long, whole long, first int, last int"))
    origins = stored(windows.groupBy("whole").agg(first, F.count("*").alias("n")).where("n > 1").drop("n"))
    return whole.union(_later(windows, origins, least_words))


def _cut_words(text: str, ranges: list[dict]) -> tuple[str, int]:
    """The text without the words in ``ranges``, and how many lines lost words."""
    data = text.encode()
    starts, ends = word_bounds(np.frombuffer(data, np.uint8), np.array([0]))
    change = np.zeros(len(starts) + 2, np.int64)
    np.add.at(change, [r["first"] + 1 for r in ranges], 1)
    np.add.at(change, [r["last"] + 2 for r in ranges], -1)
    # Removed runs of words, each from a first word up to an end.
    turns = np.flatnonzero(np.diff(np.append(np.cumsum(change) > 0, False)))
    kept, at, lines, line_end = [], 0, 0, -1
    for first, end in turns.reshape(-1, 2).tolist():
        before = data[ends[first - 1] if first else 0 : starts[first]]
        after = data[ends[end - 1] : starts[end] if end < len(starts) else len(data)]
        # Of the white space around the run, the side with more line breaks stays.
        gap = before if not first or end < len(starts) and before.count(b"\n") >= after.count(b"\n") else after
        kept += [data[at : starts[first] - len(before)], gap]
        at = ends[end - 1] + len(after)
        for word in range(first, end):
            if starts[word] > line_end:
                lines += 1
                line_end = data.find(b"\n", starts[word])
                line_end = len(data) if line_end < 0 else line_end
    left = b"".join([*kept, data[at:]]).decode()
    return left if left.strip() else "", lines


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents without later copies of repeated passages.

    ``docs`` needs ``doc_id`` (unique, never null) and ``text``; all columns are
    returned, and ``n_removed_lines`` (int) says how many lines went, in whole or in
    part.  The first copy of each passage stays.  White space and line breaks do not
    count in comparisons.  Null and short texts stay as they are; a text of which
    every word is a repeat becomes empty.
    """
    ranges = repeated_runs(docs, least_words)
    marked = stored(ranges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    columns = [c for c in docs.columns if c != "n_removed_lines"]
    place = columns.index("text")
    flagged = _may_repeat(docs.select(*columns), marked.select("doc_id")).withColumn("n_removed_lines", F.lit(0))
    # Only texts with repeats are shuffled.
    clean_already = flagged.where("not _may_repeat").drop("_may_repeat")
    keyed = flagged.where("_may_repeat").drop("_may_repeat")
    joined = keyed.alias("d").join(marked.select(F.col("doc_id").alias("marked_id"), F.col("ranges").alias("repeated_ranges")), F.col("d.doc_id") == F.col("marked_id"), "left")
    rows = joined.select(*(F.col(f"d.`{c}`") for c in columns), "n_removed_lines", "repeated_ranges")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column(len(columns) + 1)
            texts, removed = [], []
            for text, own in zip(batch.column(place), ranges):
                new, lines = _cut_words(text.as_py(), own.as_py()) if own.is_valid else (text.as_py(), 0)
                removed.append(lines)
                texts.append(new)
            out = list(batch.columns[: len(columns)])
            out[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*out, pa.array(removed, pa.int32())], names=[*columns, "n_removed_lines"])

    return clean_already.unionByName(rows.mapInArrow(clean, keyed.schema))

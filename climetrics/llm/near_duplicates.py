"""Near-duplicate texts by BagMinHash signatures and exact multiset overlap.

Two texts are near copies if the multisets of their word shingles have a
Jaccard similarity of at least ``threshold``: the sum of the smaller counts over
the sum of the larger counts.  Texts linked by such pairs form a class.

Signatures follow Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted
Sets" (2018): the weight axis of each shingle is cut into the intervals [0, 1),
[1, 2), [2, 4), [4, 8) and so on, each with a Poisson process whose points carry
a time, a weight and a register.  A register keeps its earliest point among those
below the shingle's weight, so two signatures agree in a register with a
probability that equals the weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.llm.blocks import group_links
from climetrics.llm.components import connected_components
from climetrics.llm.shingles import mix, shingle_bag, text_words
from climetrics.llm.storage import stored

THRESHOLD = 0.8
# A pair at the threshold shares at least one band with a probability of
# 1 - (1 - 0.8 ** 5) ** 24, which is over 0.9999.
BANDS = 24
BAND_ROWS = 5
_STEP = np.uint64(0xD1342543DE82EF95)


def _waits(x: np.ndarray) -> np.ndarray:
    """Exponential waiting times from 64-bit hashes, as whole multiples of 2**-40."""
    uniform = ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53
    return (np.log(uniform) * -(2.0**40)).astype(np.int64)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """BagMinHash signatures of non-empty bags: each register's earliest time, a row per bag.

    ``bags`` holds the distinct elements of each bag and their whole weights.
    Points are made for all bags at once, one after the other for each process,
    until every register of a bag is expected to be filled; a bag with an empty
    register gets twice that time.
    """
    out = np.full(len(bags) * registers, np.iinfo(np.int64).max)
    waiting = np.arange(len(bags))
    weight = np.array([counts.sum() for _, counts in bags])
    until = registers * (np.log(registers) + 2) / weight * 2.0**40
    while len(waiting):
        elements = np.concatenate([bags[k][0] for k in waiting])
        counts = np.concatenate([bags[k][1] for k in waiting])
        owner = np.repeat(waiting, [len(bags[k][0]) for k in waiting])
        low, high = 0, 1
        while len(elements):
            # The interval's length is a power of two, so dividing by this rate keeps times exact.
            rate = high - low
            seed, most, bag = mix(elements + np.array(high, np.uint64) * _STEP), counts, owner
            end = until[bag] * rate
            time = np.zeros(len(seed), np.int64)
            while len(seed):
                seed = seed + _STEP
                point = mix(seed)
                time = time + _waits(point)
                early = time <= end
                seed, most, bag, end, time, point = (x[early] for x in (seed, most, bag, end, time, point))
                place = mix(point ^ _STEP)
                inside = low + (place >> np.uint64(32)).astype(np.int64) * rate // 2**32 < most
                register = (place & np.uint64(0xFFFFFFFF)).astype(np.int64) * registers >> 32
                np.minimum.at(out, (bag * registers + register)[inside], time[inside] * 2**10 // rate)
            low, high = high, 2 * high
            more = counts > low
            elements, counts, owner = elements[more], counts[more], owner[more]
        empty = (out.reshape(-1, registers) == np.iinfo(np.int64).max).any(axis=1)
        waiting = waiting[empty[waiting]]
        until[waiting] *= 2
    return out.reshape(-1, registers)


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[list, list]]:
    """Ids and bags of the texts that have words, a bounded number of shingles at a time."""
    ids, bags, held = [], [], 0
    for doc_id, words in zip(batch.column(0).to_pylist(), text_words(batch.column(1))):
        if len(words):
            ids.append(doc_id)
            bags.append(shingle_bag(words))
            held += len(words)
        if held > 200_000:
            yield ids, bags
            ids, bags, held = [], [], 0
    if ids:
        yield ids, bags


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = (np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP)[None, :]
    rows = (np.arange(1, BAND_ROWS + 1, dtype=np.uint64) * _STEP)[None, None, :]
    for batch in batches:
        for ids, bags in _pieces(batch):
            keys = [int((mix(shingles) * counts.astype(np.uint64)).sum().view(np.int64)) for shingles, counts in bags]
            checks = [int((mix(shingles ^ _STEP) * counts.astype(np.uint64)).sum().view(np.int64)) for shingles, counts in bags]
            registers = signatures(bags, BANDS * BAND_ROWS).view(np.uint64).reshape(-1, BANDS, BAND_ROWS)
            banded = mix(mix(registers + rows).sum(axis=2) + bands).ravel().view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * BANDS, pa.int32()), pa.array(banded))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(checks, pa.int64()), lists],
                ["id", "key", "check", "bands"],
            )


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's multiset as bytes: the k-th copy of a shingle is an element of its own."""
    for batch in batches:
        payloads = []
        for words in text_words(batch.column(2)):
            shingles, counts = shingle_bag(words)
            copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            elements = np.repeat(shingles, counts)
            payloads.append(np.where(copy == 0, elements, mix(elements + copy.astype(np.uint64) * _STEP)).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(payloads, pa.binary())], ["group", "id", "payload"]
        )


def overlap_kernel(threshold: float):
    """Compares bags by exact overlap, one against many."""

    def kernel(payloads: list[bytes]):
        sizes = np.array([len(p) // 8 for p in payloads])
        _, codes = np.unique(np.frombuffer(b"".join(payloads), np.uint64), return_inverse=True)
        codes = codes.astype(np.int32)
        starts = np.cumsum(sizes) - sizes
        marked = np.zeros(int(codes.max()) + 1 if len(codes) else 0, np.int32)

        def similar(row: int, others: np.ndarray) -> np.ndarray:
            own = codes[starts[row] : starts[row] + sizes[row]]
            marked[own] = 1
            if len(others) * 2 > len(sizes):
                shared = np.add.reduceat(marked[codes], starts)[others]
            else:
                shared = np.array([marked[codes[starts[k] : starts[k] + sizes[k]]].sum() for k in others])
            marked[own] = 0
            return shared >= threshold * (sizes[row] + sizes[others] - shared) - 1e-9

        return similar

    return kernel


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The class of near copies that each document belongs to.

    ``docs`` needs the columns ``doc_id`` (unique, never null) and ``text``;
    others are ignored.  Returns one row per document: ``doc_id``,
    ``class_id`` (the smallest doc_id of its class, its own if it has no near
    copy) and ``kept`` (true for the document whose id names the class).

    Null texts and texts without words have no near copies.  Texts of fewer
    than five words match if their words are the same.  White space and line
    ends do not count.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(_sketch, "id long, key long, check long, bands array<long>"))
    # Texts with equal multisets need no comparison: the smallest id stands for them.
    distinct = stored(sketches.groupBy("key", "check").agg(F.min_by("bands", "id").alias("bands"), F.min("id").alias("id")))
    banded = distinct.select("id", F.explode("bands").alias("band"))
    leaders = stored(banded.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n"))
    candidates = connected_components(
        banded.join(leaders, "band").where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b"))
    )
    texts = docs.join(candidates, F.col("doc_id") == F.col("node")).select(
        F.col("component").alias("group"), F.col("doc_id").alias("id"), "text"
    )
    bags = texts.mapInArrow(_bags, "group long, id long, payload binary")
    classes = connected_components(group_links(bags, overlap_kernel(threshold)))
    named = distinct.select("key", "check", "id").join(classes, F.col("id") == F.col("node"), "left")
    named = stored(named.select("key", "check", F.coalesce("component", "id").alias("class_id")))
    members = sketches.select("id", "key", "check").join(named, ["key", "check"]).select("id", "class_id")
    return (
        docs.select("doc_id")
        .join(members, F.col("doc_id") == F.col("id"), "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
        .withColumn("kept", F.col("doc_id") == F.col("class_id"))
    )


def without_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents left when one of each class of near copies stays, with all their columns."""
    extra = near_duplicate_classes(docs, threshold).where("not kept").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)

"""Mixes overlapping sources to target weights by a minimum-cost flow.

Documents are counted by membership pattern, the set of sources they belong to.
Words flow from patterns to the sources that they belong to, up to each source's
target.  Using a pattern's words once is free and each further use costs more, so
the flow repeats documents only where the targets ask for it.  Documents are then
chosen in a seeded order until their pattern's share of the flow is used up.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climetrics.llm.flow import Network
from climetrics.llm.storage import stored

WORD = "[^ \\t-\\r]+"
WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
# A pattern's documents are counted in buckets of about this many, so that only few
# buckets need their documents one by one.
BUCKET_DOCS = 256
MOST_BUCKETS = 4096
# Up to this many patterns go to every executor, so that a source with most of the
# documents is not gathered; with more, Spark chooses the join.
BROADCAST_PATTERNS = 10_000


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Parts of ``total`` by weight, each at most ``most`` times its size.

    What a capped source can't take is shared by the others, again by weight,
    until none is above its cap.
    """
    targets = [0.0] * len(sizes)
    open_ = [k for k in range(len(sizes)) if weights[k] > 0]
    left = float(total)
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if unit * weights[k] >= most * sizes[k]]
        if not full:
            for k in open_:
                targets[k] = unit * weights[k]
            break
        for k in full:
            targets[k] = most * sizes[k]
            left -= targets[k]
        open_ = [k for k in open_ if k not in set(full)]
    return targets


def route_words(patterns: Sequence[tuple[Sequence[int], int]], targets: Sequence[float], repeats: int) -> list[int]:
    """Words to take from each pattern: a flow that fills the targets at the lowest cost.

    ``patterns`` gives the sources and the words of each pattern.  The k-th use of a
    pattern costs more than all uses before it, and no other arc has a cost, so
    filling the network one use after the other gives a minimum-cost flow.
    """
    begin, end = len(patterns) + len(targets), len(patterns) + len(targets) + 1
    network = Network(end + 1)
    for k, target in enumerate(targets):
        network.add(len(patterns) + k, end, round(target))
    for p, (sources, words) in enumerate(patterns):
        for source in sources:
            network.add(p, len(patterns) + source, repeats * words)
    taken = [0] * len(patterns)
    for _ in range(repeats):
        uses = [network.add(begin, p, words) for p, (_, words) in enumerate(patterns)]
        network.augment(begin, end)
        for p, arc in enumerate(uses):
            taken[p] += patterns[p][1] - arc.room
    return taken


def _fill(groups: pd.DataFrame) -> pd.DataFrame:
    """Takes documents in seeded order, passing over those that no longer fit.

    A last row without a document says how many words are left.
    """
    groups = groups.sort_values(["place", "doc_id"])
    left, chosen = int(groups["left"].iloc[0]), []
    for size in groups["size"]:
        chosen.append(size <= left)
        left -= size if chosen[-1] else 0
    taken = [*groups.loc[chosen, "doc_id"], None]
    return pd.DataFrame({"pattern": groups["pattern"].iloc[0], "bucket": groups["bucket"].iloc[0], "extra_id": pd.array(taken, "Int64"), "left": left})


def _choose(placed: DataFrame, open_: list[tuple[str, int, int]]) -> tuple[DataFrame, DataFrame]:
    """Fills words of patterns with documents in seeded order, passing over those that don't fit.

    ``open_`` gives pattern, last bucket done and words to fill.  Returns the buckets of
    which all documents up to the size ``most`` are taken, and other taken documents.
    """
    full, extra = [], []
    while open_ or not full:
        spare = placed.sparkSession.createDataFrame(open_, "pattern string, done long, left long")
        if len(open_) <= BROADCAST_PATTERNS:
            spare = F.broadcast(spare)
        fitting = placed.select("pattern", "bucket", "doc_id", "size", "place").join(spare, "pattern").where("bucket > done AND size > 0 AND size <= left")
        # Whole buckets are taken while they fit, and the next one in part.  What that
        # leaves goes to the buckets behind it, of which ever fewer documents fit.
        buckets = fitting.groupBy("pattern", "bucket").agg(F.sum("size").alias("words"), F.first("left").alias("most"))
        before = F.sum("words").over(Window.partitionBy("pattern").orderBy("bucket")) - F.col("words")
        buckets = stored(buckets.withColumn("room", F.col("most") - before).where("room > 0"))
        part = buckets.where("words > room").select("pattern", "bucket", F.col("room"))
        some = fitting.drop("left").join(part, ["pattern", "bucket"]).select("pattern", "bucket", "doc_id", "size", "place", F.col("room").alias("left"))
        filled = stored(some.groupBy("pattern").applyInPandas(_fill, "pattern string, bucket long, extra_id long, left long"))
        full.append(buckets.where("words <= room").select("pattern", "bucket", "most"))
        extra.append(filled.where("extra_id IS NOT NULL").select("extra_id"))
        open_ = [tuple(row) for row in filled.where("extra_id IS NULL AND left > 0").select("pattern", "bucket", "left").collect()]
    return reduce(DataFrame.union, full), reduce(DataFrame.union, extra)


def mix_sources(
    docs: DataFrame,
    sources: Column | None = None,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    repeats: int = MOST_REPEATS,
    seed: int = 11,
) -> DataFrame:
    """How many words of each document go into the mix.

    ``docs`` needs ``doc_id`` (unique, never null), ``text`` and ``source``;
    ``sources`` may give an array of sources instead, for documents that belong to
    several.  A null source is a source of its own.  Sources in order of their code
    points, null last, have the ``weights``, repeated as needed.  The mix has
    ``total_share`` times all words, and no document is used more than ``repeats``
    times.

    Returns ``doc_id``, ``size`` (words of the text, 0 for null), ``source_size`` and
    ``target`` (summed over the document's sources), ``copies`` and ``taken`` (size times copies).
    Documents are taken whole, so a source comes as near its target as its
    documents allow.  The same rows and seed give the same mix.  The driver holds
    one row per membership pattern, whose number does not grow with the documents.
    """
    named = F.array(F.col("source")) if sources is None else sources
    # Names get a mark in front, so that null is a name too and comes last.
    marked = F.array_sort(F.array_distinct(F.transform(named, lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("null")))))
    pattern = F.array_join(F.transform(marked, lambda s: F.concat(F.length(s).cast("string"), F.lit(":"), s)), "")
    sized = stored(
        docs.select(
            "doc_id", F.coalesce(marked, F.array(F.lit("null"))).alias("members"), F.coalesce(pattern, F.lit("4:null")).alias("pattern"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    patterns = (
        sized.groupBy("pattern").agg(F.first("members").alias("members"), F.sum("size").alias("words"), F.count("*").alias("docs"))
        .orderBy("pattern").collect()
    )
    names = sorted({m for p in patterns for m in p["members"]}, key=lambda m: (m == "null", m))
    number = {name: k for k, name in enumerate(names)}
    sizes = [0] * len(names)
    for p in patterns:
        for member in p["members"]:
            sizes[number[member]] += p["words"]
    total = total_share * sum(p["words"] for p in patterns)
    targets = share_targets(sizes, [weights[k % len(weights)] for k in range(len(names))], total, repeats)
    taken = route_words([([number[m] for m in p["members"]], p["words"]) for p in patterns], targets, repeats)

    plan, open_ = [], []
    for p, words in zip(patterns, taken):
        whole, rest = divmod(words, p["words"]) if p["words"] else (0, 0)
        own = [number[m] for m in p["members"]]
        buckets = max(1, min(MOST_BUCKETS, p["docs"] // BUCKET_DOCS))
        plan.append((p["pattern"], sum(sizes[k] for k in own), float(sum(targets[k] for k in own)), whole, buckets))
        if rest:
            open_.append((p["pattern"], -1, rest))
    schema = "pattern string, source_size long, target double, whole long, buckets long"
    planned = docs.sparkSession.createDataFrame(plan, schema)
    if len(plan) <= BROADCAST_PATTERNS:
        planned = F.broadcast(planned)
    place = F.xxhash64("doc_id", F.lit(seed))
    placed = sized.join(planned, "pattern").withColumn("place", place).withColumn("bucket", F.pmod("place", "buckets"))

    full, extra = _choose(placed, open_)
    copies = F.col("whole") + F.coalesce((F.col("size") <= F.col("most")).cast("int"), F.lit(0)) + F.col("extra_id").isNotNull().cast("int")
    return (
        placed.join(full, ["pattern", "bucket"], "left")
        .join(extra, F.col("doc_id") == F.col("extra_id"), "left")
        .select("doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, copies).otherwise(0).cast("int").alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it."""
    mix = mix_sources(docs, **options).where("copies > 0").select("doc_id", F.expr("explode(sequence(1, copies))").alias("copy"))
    return docs.join(mix, "doc_id").select(*docs.columns)

"""Toxic passages and toxicity scores by maximum-scoring segments.

A token's score is its log-odds in toxic against other texts, with a Dirichlet
prior that pulls rare tokens to zero (Monroe, Colaresi and Quinn, "Fightin'
Words", 2008).  A linear scan finds every maximal run of tokens with a positive
sum (Ruzzo and Tompa, 1999).  Because the scores are log-likelihood ratios, the
chance that a harmless text of n tokens has a run of score x or more is about
1 - exp(-n exp(-x)) (Karlin and Altschul, 1990).  Runs that this calls rare are
toxic passages.  A text's evidence is the sum of -log(chance) over all its runs; a
logistic curve fitted to the training texts turns it into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.llm.storage import stored

TOKEN = re.compile(r"[^\W_]+")
# At most this many labelled texts are learned from, chosen by a hash of their id.
TRAINING_TEXTS = 20_000
LEXICON = 5_000
PRIOR = 0.5
LEAST_EVIDENCE = 4.0
SIGNIFICANCE = 0.01


@dataclass
class ToxicityModel:
    """Scores of telling tokens, the score of all others, and the logistic curve."""

    tokens: dict[str, float] = field(default_factory=dict)
    other: float = -0.01
    intercept: float = -3.0
    slope: float = 1.0

    def passages(self, text: str) -> tuple[list[tuple[int, int, float]], float]:
        """Significant passages (start, end, score) and the evidence of all runs.

        Starts and ends are character positions in the lower-cased text.
        """
        lowered = text.lower()
        words = TOKEN.findall(lowered)
        if self.tokens.keys().isdisjoint(words):
            return [], 0.0
        hits = [(k, self.tokens[word]) for k, word in enumerate(words) if word in self.tokens]
        found, evidence = [], 0.0
        for first, last, score in maximal_runs(hits, self.other):
            chance = max(1e-300, -math.expm1(-len(words) * math.exp(-score)))
            evidence -= math.log(chance)
            if chance < SIGNIFICANCE:
                found.append((first, last, score))
        if not found:
            return [], evidence
        spans = [match.span() for match in TOKEN.finditer(lowered)]
        return [(spans[first][0], spans[last][1], score) for first, last, score in found], evidence

    def probability(self, evidence: float) -> float:
        """Probability that a text is toxic, from the evidence of its runs."""
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.intercept + self.slope * _scaled(evidence)))))


def _scaled(evidence: float) -> float:
    """Evidence on a logarithmic scale that starts at 0; a single weak run is well above it."""
    return math.log1p(1000 * evidence)


def maximal_runs(hits: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs of a token sequence, as (first, last, score), in order.

    ``hits`` gives position and positive score of the telling tokens; every
    token between them scores ``other``, which is negative.  Each hit is joined to
    earlier runs as long as that raises the sum, as Ruzzo and Tompa show.
    """
    # First and last token, sum before and after, and the last run before it whose sum before is smaller.
    runs: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in hits:
        total += other * (place - last - 1)
        first, before, total, last = place, total, total + score, place
        while True:
            k = len(runs) - 1
            while k >= 0 and runs[k][2] >= before:
                k = runs[k][4]
            if k < 0 or runs[k][3] >= total:
                break
            first, before = runs[k][0], runs[k][2]
            del runs[k:]
        runs.append((first, place, before, total, k))
    return [(first, end, after - before) for first, end, before, after, _ in runs]


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of the batch hold each token."""
    for batch in batches:
        toxic, other = Counter(), Counter()
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            (toxic if label else other).update(set(TOKEN.findall((text.as_py() or "").lower())))
        tokens = list(toxic.keys() | other.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(tokens, pa.string()), pa.array([toxic[t] for t in tokens], pa.int64()), pa.array([other[t] for t in tokens], pa.int64())],
            ["token", "toxic", "other"],
        )


def _logistic_fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly penalised logistic regression, by Newton steps."""
    design = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - y) + 0.01 * weights
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), gradient)
        weights -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), max(0.0, float(weights[1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """A model learned from the texts that ``labels`` (doc_id, toxic) names.

    At most ``texts`` labelled rows are used, chosen by a hash of their id.  Rows
    with a null label are ignored.  Without labels of both kinds the model has no
    telling tokens and gives each text the share of toxic labels.
    """
    chosen = labels.where("toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
    # The chosen ids are few by the parameter above, so every executor can hold them.
    training = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"))
    n = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    n_toxic, n_other = n.get(True, 0), n.get(False, 0)
    if not n_toxic or not n_other:
        share = (n_toxic + 0.5) / (n_toxic + n_other + 1) if n_toxic or n_other else 0.0
        return ToxicityModel(intercept=math.log(share / (1 - share)) if share else -20.0, slope=0.0)

    counts = training.mapInArrow(_token_counts, "token string, toxic long, other long")
    counts = stored(counts.groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    totals = counts.agg(F.sum("toxic"), F.sum("other"), F.count("*")).first()
    all_toxic, all_other = ((n or 0) + PRIOR * totals[2] for n in totals[:2])
    toxic, other = F.col("toxic") + PRIOR, F.col("other") + PRIOR
    score = F.log(toxic / (all_toxic - toxic)) - F.log(other / (all_other - other))
    # Signed root of the likelihood-ratio statistic of the token's two counts.
    share = all_toxic / (all_toxic + all_other)
    expected = [(F.col("toxic") + F.col("other")) * part for part in (share, 1 - share)]
    ratio = sum(F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / e)).otherwise(0.0) for c, e in zip(("toxic", "other"), expected))
    evidence = F.sqrt(F.greatest(2 * ratio, F.lit(0.0)))
    telling = (
        counts.select("token", score.alias("score"), evidence.alias("evidence"), (toxic / all_toxic).alias("in_toxic"), (other / all_other).alias("in_other"))
        .where((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("score") >= 1))
        .orderBy(F.desc("evidence"), "token")
        .limit(LEXICON)
        .collect()
    )
    gap = math.log((1 - min(0.5, sum(r["in_toxic"] for r in telling))) / (1 - min(0.5, sum(r["in_other"] for r in telling))))
    model = ToxicityModel({r["token"]: r["score"] for r in telling}, min(gap, -0.001))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = [_scaled(model.passages(t.as_py() or "")[1]) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(evidence, pa.float64()), batch.column(1)], ["x", "label"])

    rows = training.mapInArrow(measure, "x double, label boolean").groupBy(F.round("x", 3).alias("x"), "label").count().collect()
    x = np.repeat([r["x"] for r in rows], [r["count"] for r in rows])
    y = np.repeat([float(r["label"]) for r in rows], [r["count"] for r in rows])
    model.intercept, model.slope = _logistic_fit(x, y)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The toxicity of each whole text and its toxic passages.

    Returns ``doc_id``, ``toxicity`` (0 to 1, higher: more likely toxic) and
    ``passages`` (array of start, end and score).  Null and empty texts have no
    passages and get the score of a text without any.  The model's size is
    bounded by its number of telling tokens.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            found = [model.passages(text.as_py() or "") for text in batch.column(1)]
            passages = [[{"start": a, "end": b, "score": s} for a, b, s in runs] for runs, _ in found]
            chances = [model.probability(evidence) for _, evidence in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chances, pa.float64()), pa.array(passages, kind)], ["doc_id", "toxicity", "passages"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(score, "doc_id long, toxicity double, passages array<struct<start int, end int, score double>>")

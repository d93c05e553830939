"""Turns raw documents into an encoded training corpus, stage by stage.

``STAGES`` lists the stages in order.  Each takes (spark, docs, data_dir) and returns
the documents that it keeps, which the next stage works on; the last returns
token ids.  ``data_dir`` holds the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.llm import bpe, near_duplicates, queries, repeated_lines, source_mixing, toxicity
from climetrics.session import work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
DOCUMENT = ("doc_id", "text", "source", "n_chars")


def keeps_columns(stage: Stage) -> Stage:
    """A stage that hands on any further columns, whatever their names, without looking at them."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        plain = [c if c in DOCUMENT else f"_further_{k}" for k, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*plain), data_dir).select(*plain).toDF(*docs.columns)

    return run_stage


@keeps_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are more likely harmless than toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~queries.held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    rejected = scored.where("toxicity >= 0.5").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


@keeps_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages that an earlier one has; one left without words goes."""
    cleaned = repeated_lines.remove_repeated_lines(docs)
    left = cleaned.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S"))
    sizes = {"n_chars": F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")} if "n_chars" in docs.columns else {}
    return left.withColumns(sizes).select(*docs.columns)


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_duplicates.without_near_duplicates(docs)


@keeps_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, each as often as it is taken."""
    return source_mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document."""
    encoded = bpe.encode_texts(docs.select("doc_id", "source", "text"), queries.tokenizer_path("byte_bpe_50k.json"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus: every stage's result is written to the shared checkpoint folder and read again."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

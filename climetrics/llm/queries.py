"""The operators applied to the tables of a data folder.

Each function takes a session and a folder with the tables ``documents``,
``labels``, ``pages`` and ``embeddings`` as Parquet, and returns the result over the
whole table.  Tokenizer files are read from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.llm import bpe, embedding_duplicates, language_model, near_duplicates, nearest_neighbours, page_text, repeated_lines, source_mixing, token_alignment, token_counts, toxicity, web_archive, whitening
from climetrics.session import work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """The path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that toxicity is never learned from, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    docs = _table(spark, data_dir, "documents")
    counts = token_counts.section_token_counts(docs, tokenizer_path("byte_bpe_50k.tiktoken"))
    return counts.withColumn("n_tokens", F.col("n_tokens").cast("long"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of the embeddings with a cosine of at least 0.95."""
    return embedding_duplicates.embedding_classes(_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mix = source_mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has, and how many lines went."""
    return repeated_lines.remove_repeated_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "n_removed_lines")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return page_text.extract_pages(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document, and which one stays."""
    return near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out fifth."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every vector whose id is divisible by 20."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_path("byte_bpe_50k.json")
    encoded = bpe.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    decoded = bpe.decode_ids(encoded, path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page to WARC archives in the shared checkpoint folder and reads them back."""
    folder = work_dir(spark, "archives")
    web_archive.write_archives(_table(spark, data_dir, "pages"), folder)
    records = web_archive.resolve_revisits(web_archive.read_archives(spark, folder))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_alignment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are."""
    docs = _table(spark, data_dir, "documents")
    aligned = token_alignment.align_tokens(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    counted = token_alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened coordinates of every embedding."""
    rows = whitening.whiten(_table(spark, data_dir, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to a model that learns from six sevenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = language_model.fit_language_model(docs.where(~held))
    scored = language_model.score_texts(docs, model)
    return scored.select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "bits_per_byte",
    )

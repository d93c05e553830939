"""How likely a text is, by a language model with mixed contexts that learns from all training texts.

A text is a sequence of words, with ASCII letters in lower case, and one end.  The
most frequent words are symbols of their own.  Other words share a symbol by their last
two bytes, and within it each has the share of its count, or of its earlier places in the same text.  Words that no training text has
share what Good and Turing's estimate leaves for them, and are spelled from their last byte to the first.  Words
and spellings are both foretold by ``context_mixing``.

Counts of all words stay in a Spark table.  Executors hold those of the most frequent ones
only; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.llm.context_mixing import ContextModel, Sequences, fitted_contexts, in_parts
from climetrics.llm.storage import stored
from climetrics.session import work_dir

OWN_SYMBOLS = 1024
SHARED_SYMBOLS = 256
# Words whose counts every executor holds; they have at most LONGEST bytes.
FREQUENT = 1 << 17
LONGEST = 40
# Texts are split into words up to about this many bytes at once.
BYTES_AT_ONCE = 1 << 23
# New words are as likely as if a text had so many of them at each shared symbol already.
FIRST_PLACES = 64
END = OWN_SYMBOLS + SHARED_SYMBOLS
_SPELLING_END = 256


def words_of(text: bytes | None) -> list[bytes]:
    """The words between ASCII white space, with ASCII letters in lower case."""
    return text.lower().split() if text else []


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``words_of`` every text in a row, and the number of each word's text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null(b"").view(pa.string())))
    words = lists.flatten()
    text = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    # White space at an end of a text leaves an empty word there.
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), text[filled.to_numpy(zero_copy_only=False)]


def _bytes_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes behind some words, and where each word starts, with the end of the last one."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    return np.frombuffer(words.buffers()[2] or b"", np.uint8), ends


def shared_symbols(words: pa.Array) -> np.ndarray:
    """The symbol that each word shares with others by its last two bytes; no word is empty."""
    if not len(words):
        return np.zeros(0, np.int64)
    data, ends = _bytes_of(words)
    last, before = data[ends[1:] - 1], data[np.maximum(ends[1:] - 2, ends[:-1])]
    return OWN_SYMBOLS + (31 * last.astype(np.int64) + before) % SHARED_SYMBOLS


@dataclass
class _Words:
    """The words of several texts in a row: the number of each one's text, and its place among the frequent words or -1."""

    words: pa.Array
    text: np.ndarray
    places: np.ndarray
    texts: int


@dataclass
class _Frequent:
    """Symbol, count and bits within the symbol of the most frequent words."""

    names: pa.Array
    symbols: np.ndarray
    counts: np.ndarray
    bits: np.ndarray

    def find(self, texts: pa.Array) -> _Words:
        words, text = split_words(texts)
        places = pc.index_in(words, value_set=self.names).fill_null(-1).to_numpy().astype(np.int64)
        return _Words(words.view(pa.binary()), text, places, len(texts))

    def sequences(self, found: _Words) -> Sequences:
        symbols = self.symbols[found.places]
        rare = np.flatnonzero(found.places < 0)
        symbols[rare] = shared_symbols(found.words.take(pa.array(rare)))
        with_ends = np.full(len(symbols) + found.texts, END, np.int64)
        with_ends[np.arange(len(symbols)) + found.text] = symbols
        return with_ends, np.bincount(found.text, minlength=found.texts) + 1, np.zeros(found.texts, np.int64)


def _slices(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        step = max(1, BYTES_AT_ONCE * batch.num_rows // max(1, batch.column(column).nbytes))
        yield from (batch.slice(start, step) for start in range(0, batch.num_rows, step))


@dataclass
class LanguageModel:
    """What ``fit_language_model`` learned; ``counts`` has one row per training word."""

    counts: DataFrame
    tokens: int
    distinct: int
    texts: int
    frequent: Broadcast
    words: Broadcast
    spelling: Broadcast
    unseen_bits: np.ndarray

    @property
    def classes(self) -> float:
        """What a token's share is taken of when one is added to every count, that of unseen words included."""
        return float(self.tokens + self.distinct + 1)


def _earlier(keys: np.ndarray) -> np.ndarray:
    """How many equal keys stand before each one."""
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=-1) != 0
    starts = np.flatnonzero(new)
    out = np.empty(len(keys), np.int64)
    out[order] = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    return out


def bits_within(table: _Frequent, found: _Words, sequences: Sequences) -> np.ndarray:
    """Bits that tell the words of each text apart from others with the same shared symbol.

    A word that the text had before counts by that alone.  The first place of a word
    counts by its share in all training texts, which is added later where ``table`` lacks it.
    """
    symbols = sequences[0][np.arange(len(found.text)) + found.text]
    shared = np.flatnonzero(symbols >= OWN_SYMBOLS)
    text, place, symbols = found.text[shared], found.places[shared], symbols[shared]
    # Words that the table lacks get numbers of their own.
    rare = np.flatnonzero(place < 0)
    others = found.words.take(pa.array(shared[rare])).dictionary_encode()
    place[rare] = len(table.names) + others.indices.to_numpy()
    among = _earlier(text * (END + 1) + symbols) + FIRST_PLACES
    before = _earlier(text * (len(table.names) + len(others.dictionary)) + place)
    first = np.log2(among / FIRST_PLACES) + table.bits[np.minimum(place, len(table.names))]
    return np.bincount(text, np.where(before > 0, np.log2(among / np.maximum(before, 1)), first), found.texts)


def _spellings(batch: pa.RecordBatch) -> Sequences:
    """The bytes of each word from the last to the first, where its shared symbol is known."""
    words = batch.column(0).cast(pa.binary())
    if not len(words):
        return (np.zeros(0, np.int64),) * 3
    data, ends = _bytes_of(words)
    sizes = np.diff(ends).astype(np.int64)
    symbols = np.full(ends[-1] - ends[0] + len(words), _SPELLING_END, np.int64)
    # The last byte of a word comes after all earlier words, their ends and its own other bytes.
    last = 2 * (ends[:-1] - ends[0]).astype(np.int64) + np.arange(len(words)) + sizes - 1
    symbols[np.repeat(last, sizes) - np.arange(ends[-1] - ends[0])] = data[ends[0] : ends[-1]]
    return symbols, sizes + 1, shared_symbols(words)


def fit_language_model(train: DataFrame, text: str = "text") -> LanguageModel:
    """Learns from every text of ``train``.  An empty table gives a model that only knows bytes."""
    spark = train.sparkSession
    texts = train.select(F.col(text).cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        for part in _slices(batches):
            found = split_words(part.column(0))[0].value_counts()
            words = found.field("values")
            symbols = pa.array(shared_symbols(words), pa.int32())
            yield pa.RecordBatch.from_arrays([words, symbols, found.field("counts")], names=["word", "symbol", "count"])
            n += part.num_rows
        # No word is empty, so the empty string counts the ends.
        yield pa.RecordBatch.from_arrays([pa.array([""]), pa.array([END], pa.int32()), pa.array([n])], names=["word", "symbol", "count"])

    partial = texts.mapInArrow(count, "word string, symbol int, count long")
    counts = stored(partial.groupBy("word", "symbol").agg(F.sum("count").alias("count")).where("count > 0"))
    ends = counts.where("word = ''").agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    counts = counts.where("word <> ''")
    # At most one row per shared symbol.
    shares = counts.groupBy("symbol").agg(F.sum("count").alias("tokens"), F.count("*").alias("words"), F.count_if(F.col("count") == 1).alias("once")).collect()
    top = counts.where(F.octet_length("word") <= LONGEST).orderBy(F.desc("count"), "word").limit(FREQUENT).toArrow()
    names = top.column("word").combine_chunks().cast(pa.string())
    symbols, numbers = (top.column(c).to_numpy().astype(np.int64) for c in ("symbol", "count"))

    tokens, once = np.zeros(END + 1), np.ones(END + 1)
    for row in shares:
        tokens[row["symbol"]], once[row["symbol"]] = row["tokens"], row["once"] + 1
    own = min(OWN_SYMBOLS, len(names))
    np.subtract.at(tokens, symbols[:own], numbers[:own])
    within = np.log2((tokens + once)[symbols] / np.maximum(numbers, 1))
    within[:own] = 0
    symbols[:own] = np.arange(own)
    tokens[:own], tokens[END] = numbers[:own], ends
    # The last entry stands for words that are not here.
    frequent = _Frequent(names, np.append(symbols, 0), np.append(numbers, 0), np.append(within, 0.0))
    frequent = spark.sparkContext.broadcast(frequent)

    def read(batch: pa.RecordBatch) -> Sequences:
        parts = [frequent.value.sequences(frequent.value.find(part.column(0))) for part in _slices([batch])]
        return tuple(np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3

    words = fitted_contexts(texts, ContextModel(tokens), read)
    letters = np.bincount(np.frombuffer("".join(names.to_pylist()).encode(), np.uint8), minlength=_SPELLING_END + 1)
    letters[_SPELLING_END] = len(names)
    spelling = fitted_contexts(counts.select("word"), ContextModel(letters), _spellings)
    return LanguageModel(
        counts.withColumn("bits", F.log2(F.element_at(F.array(*map(F.lit, (tokens + once).tolist())), F.col("symbol") + 1) / F.col("count"))),
        int(ends) + sum(r["tokens"] for r in shares), bool(ends) + sum(r["words"] for r in shares), int(ends),
        frequent, spark.sparkContext.broadcast(words), spark.sparkContext.broadcast(spelling), np.log2((tokens + once) / once),
    )


def rare_words(found: _Words) -> tuple[pa.Array, pa.Array]:
    """Per text a list of its different words that are not frequent, and one of how often it has each."""
    rare = np.flatnonzero(found.places < 0)
    words = found.words.take(pa.array(rare)).dictionary_encode()
    size = max(1, len(words.dictionary))
    pairs, times = np.unique(found.text[rare] * size + words.indices.to_numpy(), return_counts=True)
    ends = pa.array(np.searchsorted(pairs, np.arange(found.texts + 1) * size), pa.int32())
    names = words.dictionary.take(pa.array(pairs % size)).view(pa.string())
    return pa.ListArray.from_arrays(ends, names), pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))


def score_texts(df: DataFrame, model: LanguageModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every whole text, one row per row of ``df``.

    Columns: the id, ``n_tokens`` (words and one end), ``n_known`` (those that training texts
    have), ``base_score`` (each token by its own frequency alone), ``score`` (the model's)
    and ``bits_per_byte`` (the score in bits, by the text's bytes and its end).  A null text
    counts as empty.  Repeated ids stay rows of their own; other columns are not read.
    """
    spark = df.sparkSession
    frequent, mixed, spelling, unseen = model.frequent, model.words, model.spelling, model.unseen_bits
    classes, end_count = model.classes, model.texts
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.value
        simple = np.append(np.log10((table.counts[:-1] + 1) / classes), 0)
        for part in _slices(batches, 2):
            found = table.find(part.column(2))
            sequences = table.sequences(found)
            bits = np.concatenate([mixed.value.bits(few) for few in in_parts(sequences)]) + bits_within(table, found, sequences)
            known = np.bincount(found.text, found.places >= 0, found.texts).astype(np.int64) + (end_count > 0)
            base = np.bincount(found.text, simple[found.places], found.texts) + np.log10((end_count + 1) / classes)
            columns = [sequences[1], known, base, bits, pc.add(pc.binary_length(part.column(2).fill_null(b"")), 1).cast(pa.int64())]
            yield pa.RecordBatch.from_arrays([*part.columns[:2], *map(pa.array, columns), *rare_words(found)], names=["row", "id", "n_tokens", "n_known", "base_score", "bits", "bytes", "words", "times"])

    schema = f"row long, id {id_type}, n_tokens long, n_known long, base_score double, bits double, bytes long, words array<string>, times array<long>"
    folder = work_dir(spark, "language_model")
    rows.mapInArrow(score, schema).write.parquet(folder)
    scored = spark.read.parquet(folder)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 5000):
                part = batch.slice(start, 5000)
                bits = spelling.value.bits(_spellings(part)) + unseen[shared_symbols(part.column(0).cast(pa.binary()))]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(bits)], names=["row", "times", "bits"])

    others = scored.select("row", F.inline(F.arrays_zip(F.col("words").alias("word"), "times")))
    joined = others.join(model.counts.select("word", "count", F.col("bits")), "word", "left")
    seen = joined.where("count is not null").select("row", "times", "count", "bits")
    new = joined.where("count is null").select("word", "row", "times").mapInArrow(spell, "row long, times long, bits double")
    rest = seen.unionByName(new.withColumn("count", F.lit(0).cast("long"))).groupBy("row").agg(
        F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("_known"),
        F.sum(F.col("times") * F.log10((F.col("count") + 1) / classes)).alias("_base"),
        # Later places of a word are paid for already.
        F.sum("bits").alias("_bits"),
    )
    def added(name: str, more: str):
        return F.col(name) + F.coalesce(more, F.lit(0))

    total = added("bits", "_bits")
    return scored.join(rest, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", added("n_known", "_known").alias("n_known"), added("base_score", "_base").alias("base_score"),
        (-total * float(np.log10(2))).alias("score"), (total / F.col("bytes")).alias("bits_per_byte"),
    )

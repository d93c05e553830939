"""Aligns the tokens of two tokenizers, by fragments that can be joined in any order.

Byte offsets where tokens of both tokenizers end cut a text into groups, the smallest
stretches that both spell with whole tokens.  The tokens of any part of a text form a
fragment: a prefix that is open to the left, closed groups, and a suffix that is
open to the right.  Two neighbouring fragments join by cutting the left one's suffix
together with the right one's prefix.  This operation is associative, so parts of a very
long text are tokenized by different tasks and joined in a tree.

In most texts both tokenizers start anew at a space or line feed after a word, so the
tokens from one such place to the next form a fragment of their own without open ends.
Workers keep these, as words come again.

The first tokenizer is a byte-level BPE file of the ``tokenizers`` library, the second
a ``sentencepiece`` BPE model with byte fallback.
"""

from __future__ import annotations

import os
import pickle
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.llm.bpe import _byte_characters
from climetrics.llm.storage import stored
from climetrics.session import work_dir

# Texts of more characters are cut into parts of about this many.
PART = 50_000
# Fragments that one task joins at a time.
JOINED = 8
# Words whose tokens a worker keeps.
KEPT_WORDS = 200_000
ROWS_AT_ONCE = 400
# Id pairs whose counts every executor gets: 17 bytes each.
FREQUENT_PAIRS = 1_000_000

# From a space or line feed after a word to the next such place.
_WORDS = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
# The byte-level pattern always starts anew after the last letter of a run.
_LETTERS_END = regex.compile(r"\p{L}(?=\P{L})")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_ID_BITS = 20

# Ids with the byte offsets at which their tokens end.
Tokens = list[tuple[int, int]]
Groups = list[tuple[Tokens, Tokens]]


def split_groups(a: Tokens, b: Tokens) -> Groups:
    """The tokens cut after every common end; the last part, which may be empty, is still open."""
    groups, i, j, start_a, start_b = [], 0, 0, 0, 0
    while i < len(a) and j < len(b):
        end_a, end_b = a[i][1], b[j][1]
        i += end_a <= end_b
        j += end_b <= end_a
        if end_a == end_b:
            groups.append((a[start_a:i], b[start_b:j]))
            start_a, start_b = i, j
    return [*groups, (a[start_a:], b[start_b:])]


def group_text(group: tuple[Tokens, Tokens]) -> str:
    """A group as ``a1,a2|b1``."""
    return "|".join(",".join(str(token) for token, _ in side) for side in group)


def closed_groups(a: list[int], b: list[int], size_a: list[int], size_b: list[int]) -> tuple[list[str], list[int]]:
    """Texts and links of the groups of a word that both tokenizers spell alike, from the tokens' sizes."""
    groups, links, one, other = [], [], [], []
    rest = iter(b)
    ahead = 0
    for x in a:
        one.append(x)
        ahead += size_a[x]
        while ahead > 0:
            y = next(rest)
            other.append(y)
            ahead -= size_b[y]
        if ahead == 0:
            if len(one) == len(other) == 1:
                groups.append(f"{x}|{other[0]}")
                links.append(x << _ID_BITS | other[0])
            else:
                groups.append(f"{','.join(map(str, one))}|{','.join(map(str, other))}")
                links += [x << _ID_BITS | y for x in one for y in other]
            one, other = [], []
    return groups, links


def _links(groups: Groups) -> Iterator[int]:
    """The pairs of ids in each group, as one number each."""
    return (x << _ID_BITS | y for a, b in groups for x, _ in a for y, _ in b)


@dataclass
class Fragment:
    """Tokens of one part of a text.

    ``suffix`` is None where no end is common yet: all tokens are then in ``prefix``.
    ``links`` counts the id pairs of the closed groups.
    """

    prefix: tuple[Tokens, Tokens]
    suffix: tuple[Tokens, Tokens] | None = None
    closed: list[str] = field(default_factory=list)
    n_a: int = 0
    n_b: int = 0
    links: dict[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, a: Tokens, b: Tokens) -> Fragment:
        first, *others = split_groups(a, b)
        return cls(first)._closing(others[:-1], others[-1]) if others else cls(first)

    def _closing(self, groups: Groups, suffix: tuple[Tokens, Tokens] | None) -> Fragment:
        links = dict(self.links)
        for link in _links(groups):
            links[link] = links.get(link, 0) + 1
        n_a, n_b = (sum(len(g[side]) for g in groups) for side in (0, 1))
        return Fragment(self.prefix, suffix, self.closed + [group_text(g) for g in groups], self.n_a + n_a, self.n_b + n_b, links)

    def __add__(self, other: Fragment) -> Fragment:
        """The fragment of both parts, of which ``other`` comes later."""
        if self.suffix is None and not any(self.prefix):
            return other
        mine = self.prefix if self.suffix is None else self.suffix
        *groups, last = split_groups(mine[0] + other.prefix[0], mine[1] + other.prefix[1])
        if other.suffix is not None:
            # The other's prefix ends at a common end, so nothing of it is left open.
            last = other.suffix
        if self.suffix is None:
            if not groups:
                return Fragment(last)
            joined = Fragment(groups[0])._closing(groups[1:], last)
        else:
            joined = self._closing(groups, last)
        links = joined.links
        for link, times in other.links.items():
            links[link] = links.get(link, 0) + times
        return Fragment(joined.prefix, last, joined.closed + other.closed, joined.n_a + other.n_a, joined.n_b + other.n_b, links)

    def whole(self) -> Fragment | None:
        """The fragment of a whole text with all groups closed, or None if the texts of its tokens differ."""
        if self.suffix is None or any(self.suffix):
            return None
        first = Fragment(([], []))._closing([self.prefix], self.suffix)
        return first + Fragment(([], []), self.suffix, self.closed, self.n_a, self.n_b, self.links)


class Tokenizers:
    """Both tokenizers, for any part of a text that starts and ends where they start anew."""

    def __init__(self, model_a: str, model_b: bytes):
        # Spark already uses all cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tokenizers

        self.a = tokenizers.Tokenizer.from_str(model_a)
        self.a.encode_special_tokens = True
        self.a.no_padding()
        self.a.no_truncation()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        code = _byte_characters()
        self.size_a = [0] * (max(self.a.get_vocab().values()) + 1)
        for token, i in self.a.get_vocab().items():
            self.size_a[i] = sum(c in code for c in token)
        pieces = [self.b.id_to_piece(i).replace("▁", " ") for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.encode() for p in pieces]
        self.size_b = [len(b) for b in self.bytes_b]
        self.pairs_b = {p[k : k + 2] for p in pieces if not _BYTE_PIECE.fullmatch(p) for k in range(len(p) - 1)}
        if max(len(self.size_a), len(pieces)) >= 1 << _ID_BITS:
            raise ValueError("a vocabulary of more than a million tokens")
        if any("\n" in p for p in self.pairs_b) or any(p[1] == " " != p[0] for p in self.pairs_b):
            raise ValueError("the second tokenizer joins line feeds or spaces to the word before")

    def tokens_a(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]

    def tokens_b(self, texts: list[str]) -> list[list[int]]:
        # The model puts a space first; the line feed, which joins with nothing, keeps it apart.
        return [ids[2:] for ids in self.b.encode(["\n" + t for t in texts], num_threads=1)]

    def ends_a(self, ids: Iterable[int], start: int = 0) -> Tokens:
        ids = list(ids)
        return list(zip(ids, list(accumulate((self.size_a[i] for i in ids), initial=start))[1:]))

    def ends_b(self, ids: Iterable[int], start: int = 0) -> Tokens:
        ids = list(ids)
        return list(zip(ids, list(accumulate((self.size_b[i] for i in ids), initial=start))[1:]))

    def same_text_b(self, ids: list[int], text: str) -> bool:
        return b"".join([self.bytes_b[i] for i in ids]) == text.encode()

    def cut_a(self, text: str, place: int) -> int:
        """The first place from ``place`` on where the first tokenizer starts anew."""
        found = _LETTERS_END.search(text, place)
        return found.end() if found else len(text)

    def cut_b(self, text: str, place: int) -> int:
        """The first place from ``place`` on that no token of the second tokenizer spans."""
        while 0 < place < len(text) and text[place - 1 : place + 1] in self.pairs_b:
            place += 1
        return place


_tokenizers: dict[int, Tokenizers] = {}


def _loaded(models: tuple[str, bytes]) -> Tokenizers:
    """The tokenizers; a Python worker keeps them for its next tasks."""
    key = hash(models)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = Tokenizers(*models)
    return _tokenizers[key]


class _Words:
    """Closed fragments of words, in tables that numpy can add up."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.texts: list[str] = []
        # Tokens of both sides, groups and links of each word; no tokens where texts differ.
        self.sizes = array("q")
        self.links = array("q")

    def add(self, words: Iterable[str]) -> None:
        new = list({w for w in words if w not in self.index})
        t = self.tokenizers
        for word, a, b in zip(new, t.tokens_a(new), t.tokens_b(new)) if new else ():
            self.index[word] = len(self.texts)
            if t.same_text_b(b, word):
                groups, links = closed_groups(a, b, t.size_a, t.size_b)
                self.texts.append(";".join(groups))
                self.links.extend(links)
                self.sizes.extend((len(a), len(b), len(groups), len(links)))
            else:
                self.texts.append("")
                self.sizes.extend((0, 0, 0, 0))


_COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<int>"
_NAMES = [part.split()[0] for part in _COLUMNS.split(", ")]


def _lists(counts: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def _align_short(texts: list[str | None], words: _Words) -> list[pa.Array]:
    """The output columns of texts that are taken whole."""
    found = [_WORDS.findall(" " + t) if t else [] for t in texts]
    words.add(w for text in found for w in text)
    places = [np.fromiter(map(words.index.__getitem__, text), np.int64, len(text)) for text in found]
    sizes = np.frombuffer(words.sizes, np.int64).reshape(-1, 4)
    links = np.frombuffer(words.links, np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes[:, 3])])
    # A text with a word that the tokenizers spell differently has no tokens at all.
    places = [p if sizes[p, 0].all() else p[:0] for p in places]
    every = np.concatenate([*places, np.zeros(0, np.int64)])
    row = np.repeat(np.arange(len(texts)), [len(p) for p in places])
    totals = np.zeros((len(texts), 4), np.int64)
    np.add.at(totals, row, sizes[every])
    n = sizes[every, 3]
    at = np.repeat(starts[every] - np.cumsum(n) + n, n) + np.arange(n.sum())
    keys, times = np.unique(np.repeat(row, n) << 2 * _ID_BITS | links[at], return_counts=True)
    per_row = np.bincount(keys >> 2 * _ID_BITS, minlength=len(texts))
    groups = [";".join([words.texts[k] for k in p.tolist()]) for p in places]
    return [*map(pa.array, totals.T), pa.array(groups, pa.string()), _lists(per_row, keys & (1 << 2 * _ID_BITS) - 1, pa.int64()), _lists(per_row, times, pa.int32())]


def _cut(df: DataFrame, id_type: str, models) -> DataFrame:
    """Parts of long texts for each tokenizer, with the byte offsets at which they start."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _loaded(models.value)
        for batch in batches:
            for k, text in enumerate(batch.column(2).to_pylist()):
                text = " " + text
                ends = [*range(PART, len(text) - PART // 2, PART), None]
                starts = [0] * 4
                for part, place in enumerate(ends):
                    a = len(text) if place is None else max(starts[0], tokenizers.cut_a(text, place))
                    b = len(text) if place is None else max(starts[1], tokenizers.cut_b(text, place))
                    texts = text[starts[0] : a], text[starts[1] : b]
                    columns = [pa.array([part]), pa.array([len(ends)]), *(pa.array([v]) for v in (*texts, *starts[2:]))]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(k, 1), batch.column(1).slice(k, 1), *columns], names=["row", "id", "part", "parts", "text_a", "text_b", "start_a", "start_b"])
                    starts = [a, b, *(s + len(t.encode()) for s, t in zip(starts[2:], texts))]

    return df.mapInArrow(cut, f"row long, id {id_type}, part long, parts long, text_a string, text_b string, start_a long, start_b long")


def _align_long(docs: DataFrame, id_type: str, models) -> DataFrame:
    """The output columns of long texts, whose parts are tokenized and joined by many tasks."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    parts = stored(_cut(rows, id_type, models))
    most = parts.agg(F.max("parts")).first()[0]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = _loaded(models.value)
        for batch in batches:
            for k, part in enumerate(batch.to_pylist()):
                a, b = t.tokens_a([part["text_a"]])[0], t.tokens_b([part["text_b"]])[0]
                same = t.same_text_b(b, part["text_b"])
                fragment = Fragment.of(t.ends_a(a, part["start_a"]), t.ends_b(b, part["start_b"])) if same else None
                yield pa.RecordBatch.from_arrays([*batch.slice(k, 1).columns[:3], pa.array([pickle.dumps(fragment)])], names=["row", "id", "part", "fragment"])

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        fragments = [pickle.loads(f) for f in table.column("fragment").to_pylist()]
        joined = None if None in fragments else reduce(Fragment.__add__, fragments)
        part = pa.array([table.column("part")[0].as_py() // JOINED])
        return pa.table([*table.slice(0, 1).columns[:2], part, pa.array([pickle.dumps(joined)])], names=table.column_names)

    schema = f"row long, id {id_type}, part long, fragment binary"
    fragments = parts.repartition("row", "part").mapInArrow(tokenize, schema)
    while most and most > 1:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / JOINED)).applyInArrow(join, schema)
        most = -(-most // JOINED)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, pickled in enumerate(batch.column(3).to_pylist()):
                fragment = pickle.loads(pickled)
                whole = (fragment and fragment.whole()) or Fragment(([], []))
                links = sorted(whole.links.items())
                numbers = whole.n_a, whole.n_b, len(whole.closed), sum(whole.links.values())
                columns = [*(pa.array([v]) for v in numbers), pa.array([";".join(whole.closed)]), pa.array([[x for x, _ in links]], pa.list_(pa.int64())), pa.array([[n for _, n in links]], pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(k, 1), *columns], names=["id", *_NAMES])

    return fragments.mapInArrow(finish, f"id {id_type}, {_COLUMNS}")


def align_tokens(df: DataFrame, file_a: str, file_b: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The groups of tokens that both tokenizers make of each whole text, one row per row of ``df``.

    Both read a space before the text.  Columns: the id, ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links`` (pairs of tokens that share a group), ``groups`` such as
    ``a1,a2|b1;a3|b2`` and the different id pairs ``links`` (see ``link_ids``) with how
    many ``times`` each stands in the text.

    A null or empty text has no tokens, nor has one that the second tokenizer
    changes.  Special tokens' strings are plain text.  Repeated ids stay rows of their
    own; other columns are not read.
    """
    with open(file_a, encoding="utf-8") as a, open(file_b, "rb") as b:
        models = df.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    docs = df.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    is_long = F.coalesce(F.length("text") > 2 * PART, F.lit(False))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(_loaded(models.value))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                if len(words.index) > KEPT_WORDS:
                    words.clear()
                yield pa.RecordBatch.from_arrays([part.column(0), *_align_short(part.column(1).to_pylist(), words)], names=["id", *_NAMES])

    short = docs.where(~is_long).mapInArrow(align, f"id {id_type}, {_COLUMNS}")
    return short.unionByName(_align_long(docs.where(is_long), id_type, models)).withColumnRenamed("id", id_column)


def link_ids(link) -> tuple:
    """The first and the second tokenizer's id of a link column."""
    return F.shiftright(link, _ID_BITS), link.bitwiseAND((1 << _ID_BITS) - 1)


def link_counts(aligned: DataFrame) -> DataFrame:
    """In how many texts each id pair is linked: ``link``, ``count`` and whether it is its first id's ``best``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, int] = {}
        for batch in batches:
            links, times = np.unique(batch.column(0).flatten().to_numpy(zero_copy_only=False), return_counts=True)
            for link, n in zip(links.tolist(), times.tolist()):
                total[link] = total.get(link, 0) + n
            if len(total) > FREQUENT_PAIRS:
                yield _counted(total)
                total = {}
        yield _counted(total)

    counts = aligned.select("links").mapInArrow(count, "link long, count long").groupBy("link").agg(F.sum("count").alias("count"))
    counts = stored(counts.withColumn("a", link_ids(F.col("link"))[0]))
    # At most one row per token of the first vocabulary.
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return counts.join(F.broadcast(highest), "a").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))


def _counted(total: dict[int, int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())], names=["link", "count"])


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its links.

    A link's count is the number of texts that hold its id pair.  ``count_sum`` adds
    it up over a text's links; ``n_best`` is how many of them have the highest count of
    their first id.  The most frequent pairs are looked up in a table of bounded size that
    every executor has; the others are joined.
    """
    spark = aligned.sparkSession
    folder = work_dir(spark, "alignment")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    counts = stored(link_counts(rows))
    # At most 64 rows: how many pairs have counts of each number of digits in base two.
    levels = {r["level"]: r["count"] for r in counts.groupBy(F.floor(F.log2("count")).alias("level")).count().collect()}
    least = 0 if sum(levels.values()) <= FREQUENT_PAIRS else min((k for k in [*levels, 64] if sum(n for j, n in levels.items() if j >= k) <= FREQUENT_PAIRS))
    is_frequent = F.col("count") >= F.lit(2.0**least)
    table = counts.where(is_frequent).orderBy("link").toArrow()
    known = spark.sparkContext.broadcast([table.column(c).to_numpy() for c in ("link", "count", "best")])
    others = [c for c in rows.columns if c not in ("links", "times")]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, count, best = known.value
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            mine = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            times = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            place = np.minimum(np.searchsorted(links, mine), max(len(links) - 1, 0))
            found = links[place] == mine if len(links) else np.zeros(len(mine), bool)
            values = [times * found * (table[place] if len(links) else 0) for table in (best, count)]
            sums = [np.concatenate([[0], np.cumsum(v)])[ends] for v in values]
            left = np.concatenate([[0], np.cumsum(~found)])[ends]
            rest = [_lists(np.diff(left), v[~found], kind) for v, kind in ((mine, pa.int64()), (times, pa.int32()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *(pa.array(np.diff(s)) for s in sums), *rest], names=[*others, "n_best", "count_sum", "links", "times"])

    schema = rows.select(*others, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"), "links", "times").schema
    summed = rows.select("links", "times", *others).mapInArrow(add_up, schema)
    if least == 0:
        return summed.drop("row", "links", "times")
    pairs = summed.select("row", F.inline(F.arrays_zip("links", "times"))).join(counts.where(~is_frequent).withColumnRenamed("link", "links"), "links")
    extra = pairs.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("count")).alias("more_count"))
    added = {"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_count", F.lit(0))}
    return summed.drop("links", "times").join(extra, "row", "left").withColumns(added).drop("row", "more_best", "more_count")

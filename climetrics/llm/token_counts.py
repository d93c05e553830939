"""Token counts of fields or sections, from one encoding of each whole document.

Encoding parts on their own gives other tokens at their edges than the whole
text has.  Here the whole text is encoded once, each token keeps its character
span, and the spans are joined to the sections they overlap.  A token that
crosses a boundary is allotted by a stated rule, so the counts of sections that
cover a text add up to its tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How a token that crosses a boundary is allotted: to the first section that it
# touches, to the one with most of its characters (the first, if equal), or to all
# by their share of its characters.
RULES = ("first", "most", "share")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def line_sections(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the lines of a text; each line has its line end."""
    sizes = np.array([len(line) + 1 for line in text.split("\n")])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    ends[-1] -= 1
    return starts, ends


def token_spans(text: str, sizes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each token in characters; a token has each character that it holds bytes of."""
    ends = np.cumsum(sizes[ids])
    starts = ends - sizes[ids]
    if text.isascii():
        return starts, ends
    data = np.frombuffer(text.encode(), np.uint8)
    begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return begun[starts + 1] - 1, begun[ends]


def section_counts(starts: np.ndarray, ends: np.ndarray, first: np.ndarray, last: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; sections [first, last) are in order and do not overlap."""
    counts = np.zeros(len(first))
    some = np.flatnonzero(last > first)
    if not len(some) or not len(starts):
        return counts
    low, high = first[some], last[some]
    left = np.searchsorted(high, starts, "right")
    right = np.searchsorted(low, ends, "left") - 1
    whole = left == right
    found = np.bincount(left[whole], minlength=len(some)).astype(float)
    for k in np.flatnonzero(left < right):
        touched = np.arange(left[k], right[k] + 1)
        if rule == "first":
            found[touched[0]] += 1
            continue
        held = np.minimum(high[touched], ends[k]) - np.maximum(low[touched], starts[k])
        if rule == "most":
            found[touched[np.argmax(held)]] += 1
        else:
            found[touched] += held / held.sum()
    counts[some] = found
    return counts


_encodings: dict[int, tuple] = {}


def _encoding(ranks_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file and the bytes of each token; a Python worker keeps them."""
    key = hash(ranks_file)
    if key not in _encodings:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            sizes[rank] = len(token)
        _encodings[key] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes
    return _encodings[key]


def section_token_counts(docs: DataFrame, ranks_file: str, sections: Column | None = None, rule: str = "first") -> DataFrame:
    """Tokens in each section of each document.

    ``docs`` needs ``doc_id`` and ``text``; ``sections`` gives each text's sections as
    an array of structs (start, end) in characters, in order and without overlap;
    without it the sections are the lines.
    Returns one row per section: ``doc_id``, ``section`` (from 0), ``n_chars`` and
    ``n_tokens`` (double, whole unless the rule is ``share``).  Tokens outside all
    sections are not counted.  A null text or null sections give no rows.
    ``ranks_file`` holds a byte-level vocabulary as ranks; it is read on the driver
    and sent to the executors.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    by_line = sections is None
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                out = []
                for doc_id, text, spans in zip(part.column(0).to_pylist(), part.column(1), part.column(2)):
                    if not text.is_valid or not (by_line or spans.is_valid):
                        continue
                    text = text.as_py()
                    if by_line:
                        first, last = line_sections(text)
                    else:
                        first, last = (np.array([s[end] for s in spans.as_py()], np.int64) for end in ("start", "end"))
                    starts, ends = token_spans(text, sizes, encoding.encode_to_numpy(text, disallowed_special=()))
                    out.append((doc_id, last - first, section_counts(starts, ends, first, last, rule)))
                lengths = [len(counts) for _, _, counts in out]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(np.array([d for d, _, _ in out], np.int64), lengths)),
                        pa.array(np.concatenate([np.arange(n) for n in lengths] or [[]]).astype(np.int32)),
                        pa.array(np.concatenate([c for _, c, _ in out] or [[]]).astype(np.int64)),
                        pa.array(np.concatenate([c for _, _, c in out] or [[]]).astype(np.float64)),
                    ],
                    ["doc_id", "section", "n_chars", "n_tokens"],
                )

    given = F.lit(None).cast("int") if by_line else sections
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", given.alias("sections"))
    return rows.mapInArrow(count, "doc_id long, section int, n_chars long, n_tokens double")

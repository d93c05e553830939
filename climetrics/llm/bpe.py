"""Byte-pair encoding by a tokenization automaton, and decoding by its arc labels.

The merges define a deterministic automaton over tokens, following Berglund, Martens
and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).  It is not built as a whole:
whether an arc is left is worked out from the merges when a text first needs it.
The automaton starts with one state that has an arc for every byte.  Each merge (u, v)
changes it by a small gadget: the state behind u loses its arc for v, and every
state with an arc for u gets one for the merged token, which leads where v led.
After all merges the automaton accepts exactly the token sequences that merging
in order gives, so a word's encoding is its only accepted path.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The byte-level pattern: contractions, then words, numbers and signs with at
# most one space before them, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space between two white-space characters belongs to their run.
_SPACE_RUN = re.compile(r"\s \s|\s $|^ \s|^ $")
CACHED_PIECES = 500_000
_HEAD = 4


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


class TokenizationAutomaton:
    """The automaton of one vocabulary, with a table of transitions.

    The state behind a token is found from the token alone, so states are named
    by tokens.  A state's lost arcs are kept as the merge that removed them:
    the arc for token b behind token a is missing if some merge (x, y) came
    before a took over the state behind x and before b was built on y.  A
    transition is worked out when it is first used and then read from the table.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        code = _byte_characters()
        self.special = special
        self.labels = {i: bytes(code[c] for c in token) for token, i in vocabulary.items()}
        self.labels |= {i: text.encode() for text, i in special.items()}
        self.tokens = {bytes(code[c] for c in token): i for token, i in vocabulary.items()}
        self.sizes: dict[bytes, list[int]] = {}
        by_head: dict[bytes, set[int]] = {}
        for token in self.tokens:
            by_head.setdefault(token[:_HEAD], set()).add(len(token))
        self.by_head = by_head
        self.lost: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}
        for time, (left, right) in enumerate(merges, 1):
            u, v, merged = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.lost[u, v] = time
            self.parts.setdefault(merged, (u, v))
            self.born.setdefault(merged, time)
        self.arcs: dict[tuple[int, int], bool] = {}

    @classmethod
    def from_json(cls, text: str) -> TokenizationAutomaton:
        """From the text of a ``tokenizers`` file with a byte-level BPE model."""
        data = json.loads(text)
        model = data["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        return cls(model["vocab"], merges, {t["content"]: t["id"] for t in data.get("added_tokens", [])})

    def has_arc(self, last: int, token: int) -> bool:
        """Whether the state behind ``last`` has an arc for ``token``."""
        found = self.arcs.get((last, token))
        if found is None:
            found = self.arcs[last, token] = self._work_out(last, token)
        return found

    def _work_out(self, last: int, token: int) -> bool:
        # The state behind a merged token was taken over from its right part, and
        # its own arc was built on that of its left part, both at the merge's time.
        never = len(self.lost) + 2
        behind, taken = last, never
        while True:
            ahead, built = token, never
            while True:
                time = self.lost.get((behind, ahead))
                if time is not None and time < taken and (time < built or (time == built and behind == ahead)):
                    return False
                if ahead not in self.parts:
                    break
                ahead, built = self.parts[ahead][0], self.born[ahead]
            if behind not in self.parts:
                return True
            behind, taken = self.parts[behind][1], self.born[behind]

    def _sizes(self, head: bytes) -> list[int]:
        """Sizes that a token may have where the next bytes are ``head``, longest first."""
        found = set(self.by_head.get(head, ())) | {k for k in range(1, len(head) + 1) if head[:k] in self.tokens}
        self.sizes[head] = sorted(found, reverse=True)
        return self.sizes[head]

    def encode_word(self, word: bytes) -> list[int]:
        """The accepted path over ``word``: long arcs first, stepping back from dead ends."""
        tokens, arcs = self.tokens, self.arcs
        if word in tokens:
            return [tokens[word]]
        path: list[int] = []
        ends = [0]
        dead: set[int] = set()
        start, total = 0, len(word)
        while start < total:
            head = word[start : start + _HEAD]
            for size in self.sizes.get(head) or self._sizes(head):
                token = tokens.get(word[start : start + size])
                if token is None or start + size > total or start + size in dead:
                    continue
                if path:
                    arc = arcs.get((path[-1], token))
                    if not (self.has_arc(path[-1], token) if arc is None else arc):
                        continue
                path.append(token)
                start += size
                ends.append(start)
                break
            else:
                # One token sequence is right for each prefix, so no other way to
                # this place leads on either.
                dead.add(ends.pop())
                path.pop()
                start = ends[-1]
        return path


class _Pieces(dict):
    """Encodings of pieces of text, as packed ids; the first ones are kept.

    ``lead`` is text that comes before every piece and is encoded with it.
    """

    def __init__(self, automaton: TokenizationAutomaton, lead: str = ""):
        super().__init__()
        self.automaton = automaton
        self.lead = lead

    def __missing__(self, piece: str) -> bytes:
        first, *rest = WORDS.findall(self.lead + piece) or [""]
        if rest:
            packed = self[first.removeprefix(self.lead)] + b"".join(self._word(word) for word in rest)
        else:
            packed = self._word(first)
        if len(self) < CACHED_PIECES and len(piece) < 40:
            self[piece] = packed
        return packed

    def _word(self, word: str) -> bytes:
        return array("i", self.automaton.encode_word(word.encode())).tobytes()


class Encoder:
    """Encodes whole texts with one automaton."""

    def __init__(self, automaton: TokenizationAutomaton):
        self.automaton = automaton
        self.pieces = _Pieces(automaton)
        self.after_space = _Pieces(automaton, " ")
        names = sorted(automaton.special, key=len, reverse=True)
        self.split = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def packed(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        if self.split is None or not any(name in text for name in self.automaton.special):
            return self._ordinary(text)
        return b"".join(
            np.int32(self.automaton.special[part]).tobytes() if k % 2 else self._ordinary(part)
            for k, part in enumerate(self.split.split(text))
        )

    def _ordinary(self, text: str) -> bytes:
        if _SPACE_RUN.search(text):
            return b"".join(map(self.pieces.__getitem__, WORDS.findall(text)))
        # A word takes the space before it, so the text can be cut before spaces.
        first, *rest = text.split(" ")
        return (self.pieces[first] if first else b"") + b"".join(map(self.after_space.__getitem__, rest))


_encoders: dict[int, Encoder] = {}


def _encoder(model: str) -> Encoder:
    """The encoder of a tokenizer file's text; a Python worker keeps it for its next tasks."""
    key = hash(model)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(TokenizationAutomaton.from_json(model))
    return _encoders[key]


def encode_texts(df: DataFrame, tokenizer_file: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of each whole text in the array column ``to``.

    The text column gives way to the ids; other columns stay.  A null or empty
    text has an empty array.  Strings of special tokens become those tokens.
    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library,
    read once on the driver and sent to the executors; its size does not depend
    on the data.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())
    others = [c for c in df.columns if c not in (text, to)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                packed = [encoder.packed(t.as_py() or "") for t in part.column(len(others))]
                offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], names=[*others, to])

    kept = df.select(*(df[c] for c in others), df[text])
    schema = df.select(*(df[c] for c in others), F.array().cast("array<int>").alias(to)).schema
    return kept.mapInArrow(encode, schema)


def decode_ids(df: DataFrame, tokenizer_file: str, ids: str = "token_ids", to: str = "text") -> DataFrame:
    """``df`` with the text of each array of token ids in the column ``to``.

    The ids stay.  A null array gives a null text, unknown ids give nothing, and
    bytes that are not valid UTF-8 become the replacement character.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())
    others = [c for c in df.columns if c != to]
    place = others.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = TokenizationAutomaton.from_json(model.value).labels
        sizes = np.zeros(max(labels) + 2, np.int64)
        for i, label in labels.items():
            sizes[i] = len(label)
        starts = np.cumsum(sizes) - sizes
        emitted = np.frombuffer(b"".join(labels[i] for i in sorted(labels)), np.uint8)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists = part.column(place)
                tokens = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
                tokens = np.where((tokens < 0) | (tokens >= len(sizes)), len(sizes) - 1, tokens)
                size = sizes[tokens]
                ends = np.concatenate([[0], np.cumsum(size)])
                data = emitted[np.arange(ends[-1]) + np.repeat(starts[tokens] - ends[:-1], size)].tobytes()
                lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                cuts = ends[np.concatenate([[0], np.cumsum(lengths)])].tolist()
                texts = [data[a:b].decode("utf-8", "replace") if ok else None for a, b, ok in zip(cuts, cuts[1:], lists.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*others, to])

    kept = df.select(*others)
    return kept.mapInArrow(decode, kept.withColumn(to, F.lit("").cast("string")).schema)

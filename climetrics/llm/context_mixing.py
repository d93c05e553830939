"""Sequences of symbols as yes-or-no decisions, foretold by mixing several contexts.

Every symbol has a Huffman code, so frequent symbols take few decisions.  Each decision is
foretold from the last one, two and three symbols, which are hashed with the place in
the code into one table of counts, and from the symbols' own frequencies.  These
forecasts are added up as log odds (logistic mixing).  How often the contexts have been
seen selects the weights.  They are learned from all sequences: a few at a time are foretold
from the counts of all others.  Each sequence refines them for itself as it goes on.

The table has a fixed number of places, so every executor can hold it.  Contexts may share
a place; the weights then learn to trust them less.  Up to ``LEVELS`` decisions in a row on the
same symbol have their places side by side, as most of the time goes to reaching memory.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE_BITS = 22
PIECES = 256
ORDERS = 3
# Symbols after which a sequence's weights take in what was seen.
BLOCK = 64
RATE = 0.02
# A context's count starts with this many of both answers.
PRIOR = 0.3
# Times that a context must have been seen for the next higher trust.
SEEN = np.array([1, 4, 32])
# Decisions whose places, 2 ** LEVELS - 1 at most, stand together in the table.
LEVELS = 4
# Sequences are worked on in parts of about PART_SYMBOLS, and a batch of rows in PARTS of them at least.
PART_SYMBOLS = 1 << 15
PARTS = 16
# A table of counts is copied for sequences with more decisions than this part of its places.
COPIED_FROM = 32
_MIX = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]

# Flat symbols of several sequences, how many each sequence has, and what is known before each starts.
Sequences = tuple[np.ndarray, np.ndarray, np.ndarray]


def huffman_codes(counts: np.ndarray) -> tuple[list[list[tuple[int, int]]], np.ndarray]:
    """Per symbol its decisions as (node, answer), and the log odds of each node."""
    heap = [(int(n) + 1, k) for k, n in enumerate(counts)]
    heapq.heapify(heap)
    parent: dict[int, tuple[int, int]] = {}
    odds = []
    size = len(counts)
    while len(heap) > 1:
        (few, zero), (more, one) = heapq.heappop(heap), heapq.heappop(heap)
        node = len(odds)
        parent[zero], parent[one] = (node, 0), (node, 1)
        odds.append(np.log(more / few))
        heapq.heappush(heap, (few + more, size + node))
    codes = []
    for symbol in range(size):
        code, at = [], symbol
        while at in parent:
            code.append(parent[at])
            at = size + parent[at][0]
        codes.append(code[::-1])
    return codes, np.array(odds, np.float32)


def compact(counts: np.ndarray) -> np.ndarray:
    """Counts of both answers by place in 16 bits each; larger ones are scaled down and keep their ratio."""
    counts = counts.reshape(-1, 2)
    most = counts.max(axis=1, initial=1)[:, None]
    return np.where(most > 65535, counts * (65535 / most), counts).astype(np.uint16)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after the other."""
    ends = np.cumsum(sizes)
    out = np.repeat(starts - ends + sizes, sizes)
    out += np.arange(len(out))
    return out


def _log_odds(no: np.ndarray, yes: np.ndarray) -> np.ndarray:
    return np.log((yes + np.float32(PRIOR)) / (no + np.float32(PRIOR)))


def _trust(times: np.ndarray) -> np.ndarray:
    """0 to 3, by how often a context was seen."""
    return sum((times >= least).view(np.int8) for least in SEEN.astype(np.float32))


class ContextModel:
    """Codes of all symbols, and what their contexts foretell once ``learn`` was called."""

    def __init__(self, counts: np.ndarray):
        codes, odds = huffman_codes(counts)
        self.lengths = np.array([len(c) for c in codes])
        self.starts = np.cumsum(self.lengths) - self.lengths
        nodes = np.array([node for code in codes for node, _ in code], np.int64)
        self.answers = np.array([answer for code in codes for _, answer in code], np.int8)
        self.odds = odds[nodes]
        # Where each decision stands below the first one of its group, numbered like a heap.
        level = (np.arange(len(nodes)) - np.repeat(self.starts, self.lengths)) % LEVELS
        self.below = np.ones(len(nodes), np.int64)
        for k in range(1, LEVELS):
            at = np.flatnonzero(level == k)
            self.below[at] = self.below[at - 1] * 2 + self.answers[at - 1]
        # The groups of each symbol, by their first node, and how many decisions they have.
        first = np.flatnonzero(level == 0)
        self.groups, self.group_sizes = nodes[first].astype(np.uint64), np.diff(first, append=len(nodes))
        self.group_numbers = -(-self.lengths // LEVELS)
        self.group_starts = np.cumsum(self.group_numbers) - self.group_numbers
        self.counts, self.forecasts = np.zeros((1 << PLACE_BITS, 2), np.uint16), None
        # Until weights are learned, a sequence goes by the symbols' own odds.  Per set of weights
        # this holds the equations that they solve: a matrix, and the right side as its last column.
        self.equations = np.tile(np.eye(ORDERS + 1, ORDERS + 2), ((len(SEEN) + 1) ** 2, 1, 1))
        self.equations[:, 0, -1] = 1
        self.add_equations(np.zeros_like(self.equations))

    def learn(self, counts: np.ndarray) -> ContextModel:
        """Takes in the counts of both answers at every place of the table."""
        self.counts, self.forecasts = compact(counts), None
        return self

    def all_counts(self) -> np.ndarray:
        """The counts of both answers by place, in a type that can go below zero."""
        return self.counts.reshape(-1, 2).astype(np.int32)

    def add_equations(self, more: np.ndarray) -> None:
        self.equations = self.equations + more
        self.weights = np.linalg.solve(self.equations[..., :-1], self.equations[..., -1:])[..., 0].astype(np.float32)

    def _decisions(self, sequences: Sequences, order: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """How many decisions each symbol takes, the log odds and answer of each, and its place in the table by number of symbols before.

        ``order`` rearranges the symbols, whose contexts stay those of their sequence.
        """
        symbols, sizes, known = sequences
        ordered = symbols[order]
        lengths, numbers = self.lengths[ordered], self.group_numbers[ordered]
        at, groups = _ranges(self.starts[ordered], lengths), _ranges(self.group_starts[ordered], numbers)
        below, groups, group_sizes = self.below.take(at), self.groups.take(groups), self.group_sizes.take(groups)
        inside = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        known = np.repeat(known, sizes).astype(np.uint64)
        places, context = [], np.zeros(len(symbols), np.uint64)
        for number in range(1, ORDERS + 1):
            before = known.copy()
            before[number:] = np.where(inside[number:] < number, known[number:], ~symbols[:-number].astype(np.uint64))
            context = (context ^ before) * _MIX[0] + _MIX[1]
            context ^= context >> np.uint64(29)
            # The decisions of a group stand together, so one hash places them all.
            mixed = np.repeat(context[order], numbers)
            mixed ^= groups
            mixed *= _MIX[2]
            mixed >>= np.uint64(64 - PLACE_BITS)
            place = np.repeat(mixed.view(np.int64), group_sizes)
            place ^= below
            places.append(place)
        return lengths, self.odds.take(at), self.answers.take(at), places

    def count(self, sequences: Sequences, total: np.ndarray) -> np.ndarray:
        """Adds to ``total`` how often each place of the table saw each answer."""
        _, _, answers, places = self._decisions(sequences)
        for place in places:
            place += place
            place += answers
            np.add.at(total, place, total.dtype.type(1))
        return total

    def _forecasts(self) -> np.ndarray:
        """The log odds of every place; the last two bits of each number hold its trust."""
        if self.forecasts is None:
            self.forecasts = np.empty(1 << PLACE_BITS, np.float32)
            for start in range(0, 1 << PLACE_BITS, 1 << 16):
                no, yes = self.counts.reshape(-1, 2)[start : start + (1 << 16)].T.astype(np.float32)
                bits = _log_odds(no, yes).view(np.uint32) & np.uint32(0xFFFFFFFC)
                self.forecasts[start : start + (1 << 16)] = (bits | _trust(no + yes).view(np.uint8)).view(np.float32)
        return self.forecasts

    def fit_weights(self, sequences: Sequences, rounds: int = 8, others: np.ndarray | None = None) -> ContextModel:
        """Learns the weights from sequences that were counted, by Newton's method.

        They are foretold from the counts of all others.  Later calls add to what earlier ones found.
        ``others`` is what ``all_counts`` gives, which many calls can share: the sequences' own counts are taken
        out of it and put back.
        """
        _, simple, answers, places = self._decisions(sequences)
        others = self.all_counts() if others is None else others
        for place in places:
            np.subtract.at(others.ravel(), place * 2 + answers, np.int32(1))
        odds, gate, pairs = [simple], np.zeros(len(simple), np.int8), others.view(np.int64).ravel()
        for number, place in enumerate(places, 1):
            # One look at memory finds both counts.
            known = pairs.take(place).view(np.int32).astype(np.float32)
            np.maximum(known, 0, out=known)
            no, yes = known[::2], known[1::2]
            odds.append(_log_odds(no, yes))
            if number >= ORDERS - 1:
                gate += _trust(no + yes) * np.int8((len(SEEN) + 1) ** (number - ORDERS + 1))
        # Many sequences touch so much of the table that copying it is faster.
        if len(answers) * COPIED_FROM > len(others):
            np.copyto(others, self.counts.reshape(others.shape))
        else:
            for place in places:
                np.add.at(others.ravel(), place * 2 + answers, np.int32(1))
        order = np.argsort(gate, kind="stable")
        odds, answers = np.stack([o.take(order) for o in odds]), answers.take(order).astype(np.float32)
        ends = np.cumsum(np.bincount(gate, minlength=len(self.weights)))
        more = np.zeros_like(self.equations)
        for k, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
            x, y, weights = odds[:, start:end], answers[start:end], self.weights[k]
            for _ in range(rounds if end > start else 0):
                p = 1 / (1 + np.exp(-np.clip(weights @ x, -15, 15)))
                more[k, :, :-1] = (x * (p * (1 - p))) @ x.T
                more[k, :, -1] = more[k, :, :-1] @ weights + x @ (y - p)
                both = self.equations[k] + more[k]
                weights = np.linalg.solve(both[:, :-1], both[:, -1]).astype(np.float32)
        self.add_equations(more)
        return self

    def bits(self, sequences: Sequences) -> np.ndarray:
        """The code length of every sequence in bits: minus the binary logarithm of its probability."""
        symbols, sizes, _ = sequences
        block = (np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) // BLOCK
        # The first blocks of all sequences, then the second ones.  Small types sort in linear time.
        order = np.argsort(block.astype(np.min_scalar_type(block.max(initial=0))), kind="stable")
        lengths, simple, answers, places = self._decisions(sequences, order)
        sequence = np.repeat(np.repeat(np.arange(len(sizes)), sizes)[order], lengths)
        odds, slot = [simple], sequence * len(self.weights)
        for number, place in enumerate(places, 1):
            odds.append(self._forecasts().take(place))
            if number >= ORDERS - 1:
                slot += (odds[-1].view(np.uint32) & np.uint32(3)) * np.uint32((len(SEEN) + 1) ** (number - ORDERS + 1))
        weights = np.tile(self.weights, (len(sizes), 1)).T.copy()
        sign = (2 * answers - 1).astype(np.float32)
        logs = np.empty(len(sign), np.float32)
        start = 0
        for end in np.append(0, np.cumsum(lengths))[np.cumsum(np.bincount(block))].tolist():
            mine, seen, answer = slot[start:end], [o[start:end] for o in odds], sign[start:end]
            total = sum(w.take(mine) * s for w, s in zip(weights, seen))
            right = 1 / (1 + np.exp(-np.clip(total * answer, -15, 15)))
            logs[start:end] = np.log(right)
            if end < len(sign):
                error = RATE * (1 - right) * answer
                for w, s in zip(weights, seen):
                    w += np.bincount(mine, error * s, len(w))
            start = end
        return np.bincount(sequence, logs, len(sizes)) / -np.log(2)


def in_parts(sequences: Sequences) -> Iterator[Sequences]:
    """The sequences, a few at a time."""
    symbols, sizes, known = sequences
    ends = np.cumsum(sizes)
    step = max(1, min(PART_SYMBOLS, len(symbols) // PARTS))
    cuts = [0, *(np.flatnonzero(np.diff((ends - 1) // step)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield symbols[ends[start] - sizes[start] : ends[end - 1]], sizes[start:end], known[start:end]


def fitted_contexts(df: DataFrame, model: ContextModel, read: Callable[[pa.RecordBatch], Sequences]) -> ContextModel:
    """The model with contexts counted over all rows of ``df`` and weights learned from all of them.

    Each task learns from its own rows; what the tasks found is added up.
    """
    model.learn(count_contexts(df, model, read))
    shared = df.sparkSession.sparkContext.broadcast(model)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, rounds, others = copy(shared.value), 8, shared.value.all_counts()
        for batch in batches:
            for part in in_parts(read(batch)):
                mine.fit_weights(part, rounds, others)
                rounds = 1
        found = mine.equations - shared.value.equations
        yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()])], names=["equations"])

    # One row of a few kilobytes per task.
    for row in df.mapInArrow(fit, "equations binary").collect():
        model.add_equations(np.frombuffer(row["equations"]).reshape(model.equations.shape))
    shared.unpersist()
    return model


def count_contexts(df: DataFrame, model: ContextModel, read: Callable[[pa.RecordBatch], Sequences]) -> np.ndarray:
    """The compact table of counts over all sequences that ``read`` finds in the rows of ``df``.

    Each task sends its own table in pieces, which are added up piece by piece.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    size = (2 << PLACE_BITS) // PIECES

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 << PLACE_BITS, np.uint32)
        for batch in batches:
            for part in in_parts(read(batch)):
                shared.value.count(part, total)
        for piece in np.flatnonzero(total.reshape(PIECES, size).any(axis=1)).tolist():
            part = total[piece * size : (piece + 1) * size]
            # Nearly all counts are small and take a few bits each once compressed.
            large = np.flatnonzero(part > 255)
            small = pa.compress(np.minimum(part, 255).astype(np.uint8).tobytes(), "zstd", asbytes=True)
            columns = small, large.tobytes(), part[large].astype(np.int64).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([piece]), *(pa.array([c]) for c in columns)], names=["piece", "small", "places", "large"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(size, np.int64)
        for small, places, large in zip(*(table.column(c).to_pylist() for c in ("small", "places", "large"))):
            part = np.frombuffer(pa.decompress(small, size, "zstd"), np.uint8).astype(np.int64)
            part[np.frombuffer(places, np.int64)] = np.frombuffer(large, np.int64)
            total += part
        return pa.table({"piece": table.column("piece").slice(0, 1), "counts": pa.array([compact(total).tobytes()])})

    parts = df.mapInArrow(partial, "piece long, small binary, places binary, large binary")
    table = np.zeros((PIECES, size), np.uint16)
    for row in parts.groupBy("piece").applyInArrow(add, "piece long, counts binary").toLocalIterator():
        table[row["piece"]] = np.frombuffer(row["counts"], np.uint16)
    return table.ravel()

"""Maximum flows and minimum cuts of small networks."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass


@dataclass
class Arc:
    to: int
    room: int
    back: int


class Network:
    """A directed network with whole-number capacities."""

    def __init__(self, nodes: int):
        self.arcs: list[list[Arc]] = [[] for _ in range(nodes)]

    def add(self, start: int, end: int, room: int, back: int = 0) -> Arc:
        """An arc with capacity ``room``, and ``back`` in the other direction."""
        arc = Arc(end, room, len(self.arcs[end]))
        self.arcs[start].append(arc)
        self.arcs[end].append(Arc(start, back, len(self.arcs[start]) - 1))
        return arc

    def augment(self, start: int, end: int) -> set[int]:
        """Sends as much as fits, along shortest paths; returns the start's side of a minimum cut."""
        while True:
            came: dict[int, tuple[int, Arc]] = {start: (start, None)}
            queue = deque([start])
            while queue and end not in came:
                node = queue.popleft()
                for arc in self.arcs[node]:
                    if arc.room > 0 and arc.to not in came:
                        came[arc.to] = node, arc
                        queue.append(arc.to)
            if end not in came:
                return set(came)
            path, node = [], end
            while node != start:
                node, arc = came[node]
                path.append(arc)
            amount = min(arc.room for arc in path)
            for arc in path:
                arc.room -= amount
                self.arcs[arc.to][arc.back].room += amount

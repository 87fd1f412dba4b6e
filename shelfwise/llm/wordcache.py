"""Bounded per-worker memory of what a tokenizer gives for pieces of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from sys import getsizeof

# What the dictionary itself needs for an entry, roughly.
ENTRY_BYTES = 100


def _size(value) -> int:
    return getsizeof(value) + (sum(map(getsizeof, value)) if isinstance(value, tuple) else 0)


class PieceCache(dict):
    """Results by piece; missing ones are computed together.

    A cache that holds ``limit`` bytes starts anew with the ``known``
    results it began with.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], known: dict | None = None,
                 limit: int = 64 << 20):
        super().__init__(known or {})
        self.compute, self.known, self.limit, self.held = compute, known or {}, limit, 0

    def provide(self, pieces: Iterable[str]) -> None:
        """Make sure that every piece has its result until the next call."""
        pieces = set(pieces)
        missing = [p for p in pieces if p not in self]
        if missing and self.held > self.limit:
            self.clear()
            self.update(self.known)
            self.held = 0
            missing = [p for p in pieces if p not in self]
        if missing:
            found = list(self.compute(missing))
            self.held += ENTRY_BYTES * len(missing) + sum(map(getsizeof, missing)) + sum(map(_size, found))
            self.update(zip(missing, found))

"""Values of words, computed once per worker and looked up for every later occurrence."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class WordMemo(dict):
    """``memo[word]`` is ``compute(word)``, remembered up to a fixed number of words.

    Corpora repeat a small part of their words most of the time, so a value that depends on the
    word alone need not be computed per occurrence. ``trim`` empties a memo that has outgrown
    ``limit``; words longer than ``longest`` are computed anew, so memory stays bounded.
    """

    def __init__(self, compute: Callable[[bytes], Any], limit: int = 300_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, word: bytes) -> Any:
        value = self.compute(word)
        if len(word) <= self.longest:
            self[word] = value
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()

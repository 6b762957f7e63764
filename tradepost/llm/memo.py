"""A bounded memory of results that repeat, such as the tokens of common words."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any


class Memo(dict):
    """``memo[key]`` is ``compute(key)``; the first ``limit`` keys are remembered, later ones recomputed.

    Keys of more than ``longest`` characters or bytes are never remembered, as
    a few long texts would fill the memory that many words need.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int = 250_000, longest: int | None = None) -> None:
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key: Hashable) -> Any:
        value = self.compute(key)
        if len(self) < self.limit and (self.longest is None or len(key) <= self.longest):
            self[key] = value
        return value

"""Function memoization with a size-bounded cache."""

from __future__ import annotations

from collections.abc import Callable, Hashable

# The whole cache is cleared when it reaches this many entries (about 60 MB).
MEMO_ENTRIES = 340_000


class Memo(dict):
    """A dict that computes and caches missing values. Cache hits need no Python-level call."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value

"""A bounded memory for values that are costly to compute and asked for again and again."""

from __future__ import annotations

from collections.abc import Callable


class Memory(dict):
    """Values by text, computed on first use.

    It holds at most ``size`` texts of up to ``longest`` characters twice over: when the newer half is full, it takes the
    place of the older one, so what is still in use stays.  Longer texts are computed each time.
    """

    def __init__(self, compute: Callable, size: int, longest: int):
        super().__init__()
        self.compute, self.size, self.longest = compute, size, longest
        self.older: dict = {}

    def __missing__(self, text: str):
        value = self.older.get(text)
        if value is None:
            value = self.compute(text)
        if len(text) <= self.longest:
            if len(self) >= self.size:
                self.older = dict(self)
                super().clear()
            self[text] = value
        return value

    def clear(self) -> None:
        super().clear()
        self.older = {}

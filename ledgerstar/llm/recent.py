"""A table of computed values that keeps those used lately."""

from __future__ import annotations

from collections.abc import Callable


class Recent(dict):
    """``table[key]`` is ``make(key)``, made once as long as the key stays in use.

    At most ``size`` values are held, in two halves. When the newer half is full, the older one goes,
    except for what was asked for meanwhile. Keys longer than ``longest`` are not kept.
    """

    def __init__(self, make: Callable[[str], object], size: int, longest: int | None = None):
        super().__init__()
        self._make, self._half, self._longest = make, max(1, size // 2), longest
        self._older: dict = {}

    def __missing__(self, key):
        if self._longest is not None and len(key) > self._longest:
            return self._make(key)
        value = self._older.get(key)
        if value is None:
            value = self._make(key)
        if len(self) >= self._half:
            self._older = self.copy()
            self.clear()
        self[key] = value
        return value

"""A memo of bounded size that keeps what was used lately."""

from __future__ import annotations

from collections.abc import Callable


class RecentMemo(dict):
    """Computes missing values with ``make`` and holds at most twice ``entries`` of them.

    When full, the entries become the older half and the previous older half
    goes; a value found there moves back.  Frequent keys therefore stay.
    """

    def __init__(self, make: Callable, entries: int = 1 << 19):
        super().__init__()
        self._make, self._entries, self._older = make, entries, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._make(key)
        if len(self) >= self._entries:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value

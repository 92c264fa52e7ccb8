"""Tables that a Python worker keeps between tasks, those of one operator at a time.

Spark uses a worker again for the tasks of later stages. Tables that are
costly to build stay there, until a task of another operator needs its own.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_kept: dict[str, Any] = {}


def kept(name: str, make: Callable[[], Any]) -> Any:
    """The tables called ``name``, made on first use; whatever else the worker kept is given up."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]

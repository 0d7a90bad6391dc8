"""What Python workers keep between tasks."""

from __future__ import annotations

import gc
from collections.abc import Callable
from typing import Any

_kept: dict[tuple, Any] = {}


def kept(make: Callable, *arguments) -> Any:
    """``make(*arguments)``, made once by each worker for all its tasks.

    Workers serve one stage after another.  A worker keeps a single model: the
    next one takes the place of the last, so that their sizes don't add up.
    """
    key = make, arguments
    if key not in _kept:
        _kept.clear()
        gc.collect()
        _kept[key] = make(*arguments)
    return _kept[key]

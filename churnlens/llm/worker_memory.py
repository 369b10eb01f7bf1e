"""What a worker process remembers between tasks, one large thing at a time.

Python workers live on through later stages, so what one operator has gathered would still take
memory while another runs.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_held: tuple[Hashable, Any] | None = None


def remember(key: Hashable, make: Callable[[], Any]) -> Any:
    """What `make` returned for this key; what was remembered for another key is dropped first."""
    global _held
    held = _held
    if held is None or held[0] != key:
        _held = held = None
        held = (key, make())
    # The newest key is kept, since comparing a large one with itself costs nothing.
    _held = (key, held[1])
    return held[1]

"""Tables that an object computes on first use and then keeps."""

import threading
from collections.abc import Callable
from contextvars import Context
from functools import cache
from typing import Any


def computed_once(compute: Callable[[Any], Any]) -> property:
    """Like `functools.cached_property`, but threads that ask together share one computation."""
    value = f"_{compute.__name__}_value"
    lock = f"_{compute.__name__}_lock"

    def get(owner: Any) -> Any:
        state = vars(owner)
        with state.setdefault(lock, threading.Lock()):
            if value not in state:
                # A fresh context keeps the table out of any `temporary_tables` block of the caller.
                state[value] = Context().run(compute, owner)
        return state[value]

    return property(get, doc=compute.__doc__)


class SharedResult:
    """A result that several threads may need, and that the first of them computes."""

    def __init__(self, compute: Callable[[], Any]):
        self._compute = cache(compute)
        self._lock = threading.Lock()

    @property
    def value(self) -> Any:
        """The result; its tables belong to the caller's `temporary_tables` block, if there is one."""
        with self._lock:
            return self._compute()

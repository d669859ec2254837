"""Hand-worked click stream and time helpers shared by the tests."""

from __future__ import annotations

import datetime as dt

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> str:
    """Event-time text ``seconds`` after 2024-01-01 00:00:00 UTC."""
    return (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def ms(seconds: float) -> int:
    return int((BASE + dt.timedelta(seconds=seconds)).timestamp() * 1000)


# The hand-worked click stream: (seq, user, url, seconds after BASE).
CLICK_STREAM = [
    (0, "Anna", "home", 1), (1, "Bob", "home", 3), (2, "Anna", "login", 4), (3, "Anna", "home", 9),
    (4, "Bob", "login", 10), (5, "Anna", "market", 12), (6, "Anna", "home", 16), (7, "Carter", "home", 21),
    (8, "Anna", "login", 27),
]

"""Phrases of a text at rolling-hash triggers (prefix-free parsing).

Every string of a given length contains at least one trigger: the smallest
rolling hash among its short substrings.  Strings that start next to each other
and share their trigger form a phrase.  Equal strings have equal triggers, so
two texts that share a string also share the trigger's value there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TRIGGER_BYTES = 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Phrases:
    """Parallel arrays: the first and last start of the phrase's strings, a hash
    of the trigger, and a hash of all text that its strings cover."""

    first: np.ndarray
    last: np.ndarray
    trigger: np.ndarray
    content: np.ndarray


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Powers:
    """Powers of the hash base and of its inverse, as far as texts need them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, length: int) -> None:
        if length > len(self.up):
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(max(length, 2 * len(self.up)), base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))


def parse(text: bytes, length: int, powers: Powers) -> Phrases:
    """The phrases of ``text`` for strings of ``length`` bytes."""
    strings = len(text) - length + 1
    if strings < 1:
        none = np.zeros(0, np.int64)
        return Phrases(none, none, none.view(np.uint64), none.view(np.uint64))
    values = _VALUES[np.frombuffer(text, np.uint8)]
    rolling, size = values, 1
    while size < TRIGGER_BYTES:
        factor = np.uint64(pow(_BASE, size, 1 << 64))
        rolling, size = rolling[:-size] * factor + rolling[size:], 2 * size
    rolling = _mix(rolling)
    # The hash above, the place below: of equal hashes the first is smallest.
    smallest = (rolling & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(rolling), dtype=np.uint64)
    window, size = length - TRIGGER_BYTES + 1, 1
    while 2 * size <= window:
        smallest, size = np.minimum(smallest[:-size], smallest[size:]), 2 * size
    smallest = np.minimum(smallest[:strings], smallest[window - size : window - size + strings])
    place = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], strings) - 1
    powers.reach(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(values * powers.up[: len(text)], out=sums[1:])
    content = (sums[last + length] - sums[first]) * powers.down[first]
    content = _mix(content + (last - first).astype(np.uint64) * np.uint64(_INVERSE))
    return Phrases(first, last, rolling[place[first]], content)


def string_hashes(texts: bytes, sizes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes in texts that are joined end to
    end, none of them reaching over the end of its text."""
    if not len(sizes):
        return np.zeros(0, np.uint64)
    values = _VALUES[np.frombuffer(texts, np.uint8)]
    total, rolling, size, done = np.zeros(len(values) - length + 1, np.uint64), values, 1, 0
    while done < length:
        if length & size:
            total = total * np.uint64(pow(_BASE, size, 1 << 64)) + rolling[done : done + len(total)]
            done += size
        rolling, size = rolling[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + rolling[size:], 2 * size
    inside = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return _mix(total[(inside <= np.repeat(sizes, sizes) - length)[: len(total)]])

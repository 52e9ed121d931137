"""Content-defined seeds: positions that equal passages have in common, whatever surrounds them.

Of all ``SEED``-byte strings inside every window of ``LENGTH`` bytes, the one with the least
hash is a seed (a minimizer).  Two equal windows have the same seed at the same offset, so
comparing texts around equal seeds finds every passage that they share.
"""

from __future__ import annotations

import numpy as np

#: Bytes of a passage, and of a seed inside it.
LENGTH, SEED = 400, 128
#: Window starts to which a seed can belong: it lies up to REACH bytes behind the start.
REACH = LENGTH - SEED
#: Bytes hashed at a time; longer texts are cut into overlapping pieces.
PIECE = 1 << 20

_random = np.random.default_rng(7)
_CODES = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Hasher:
    """64-bit polynomial hashes of any part of a byte array of up to ``size`` bytes."""

    def __init__(self, size: int):
        self.up, self.down = _powers(_BASE, size + 1), _powers(_INVERSE, size + 1)

    def load(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * self.up[: len(data)], out=self.sums[1:])

    def parts(self, begin: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[end] - self.sums[begin]) * self.down[: len(self.sums)][begin]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(29))


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _pieces(texts: list[bytes]):
    """Groups of (text number, first byte, text part) of about PIECE bytes that hold every window whole."""
    group, size = [], 0
    margin = LENGTH + REACH
    for k, text in enumerate(texts):
        if len(text) < LENGTH:
            continue
        for begin in range(0, len(text) - LENGTH + 1, PIECE):
            first = max(0, begin - REACH)
            part = text[first : begin + PIECE + margin + LENGTH]
            group.append((k, first, begin - first, part))
            size += len(part)
            if size >= PIECE:
                yield group
                group, size = [], 0
    if group:
        yield group


def find_seeds(texts: list[bytes], hasher: Hasher) -> np.ndarray:
    """Seeds of all texts: columns text number, position, hash of the seed, hash of its surroundings.

    The surroundings reach REACH bytes to both sides of the seed, or to the text's end; they
    hold every window to which the seed can belong.
    """
    found = []
    for group in _pieces(texts):
        data = np.frombuffer(b"".join(p for *_, p in group), np.uint8)
        sizes = np.array([len(p) for *_, p in group])
        ends = np.cumsum(sizes)
        starts = ends - sizes
        hasher.load(data)
        n = len(data)
        hashes = hasher.parts(slice(0, n - SEED + 1), slice(SEED, n + 1))
        # The place in the low bits breaks ties to the left and comes out with the minimum.
        least = _window_least(
            hashes & ~np.uint64(0xFFFFFFFF) | np.arange(len(hashes), dtype=np.uint64), REACH + 1
        )
        windows = np.zeros(len(least) + 1, np.int32)
        for (_, _, skip, _), a, b in zip(group, starts, ends):
            windows[a + skip] += 1
            windows[min(b - LENGTH + 1, a + skip + PIECE)] -= 1
        places = np.unique(least[np.cumsum(windows[:-1]) > 0] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        own = np.searchsorted(ends, places, side="right")
        left = np.maximum(starts[own], places - REACH)
        right = np.minimum(ends[own], places + LENGTH)
        around = hasher.parts(left, right) + (places - left).astype(np.uint64) * _BASE
        number = np.array([k for k, *_ in group])[own]
        position = places - starts[own] + np.array([f for _, f, *_ in group])[own]
        found.append(np.stack([number, position, hashes[places].view(np.int64), around.view(np.int64)]))
    if not found:
        return np.zeros((4, 0), np.int64)
    seeds = np.concatenate(found, axis=1)
    # Neighbouring pieces may both find a seed.
    _, once = np.unique(seeds[0] << 40 | seeds[1], return_index=True)
    return seeds[:, once]


def repeated_windows(around: list[bytes], left: np.ndarray) -> np.ndarray:
    """Which windows around equal seeds occur more than once among the given surroundings.

    ``left`` counts the bytes before each seed.  Windows are sorted and compared with their
    neighbours, one offset to the seed at a time.  Returns columns number, first and last + 1
    byte of each run of repeated windows, relative to the seed.
    """
    width = REACH + LENGTH
    grid = np.zeros((len(around), width), np.uint8)
    for row, text, before in zip(grid, around, left.tolist()):
        row[REACH - before : REACH - before + len(text)] = np.frombuffer(text, np.uint8)
    last = REACH - left + np.array([len(t) for t in around])
    columns = np.ascontiguousarray(grid.T)
    rolling = np.zeros(len(around), np.uint64)
    for column in columns[:LENGTH]:
        rolling = rolling * _BASE + _CODES[column]
    top = np.uint64(pow(int(_BASE), LENGTH, 1 << 64))
    repeated = np.zeros((REACH + 3, len(around)), bool)
    for t in range(REACH + 1):
        inside = np.flatnonzero((REACH - left <= t) & (t + LENGTH <= last))
        order = inside[np.argsort(rolling[inside])]
        same = np.flatnonzero(rolling[order[1:]] == rolling[order[:-1]])
        repeated[t + 1, order[same]] = repeated[t + 1, order[same + 1]] = True
        if t < REACH:
            rolling = rolling * _BASE + _CODES[columns[t + LENGTH]] - _CODES[columns[t]] * top
    flips = np.diff(repeated.astype(np.int8), axis=0).T
    number, begin = np.nonzero(flips == 1)
    _, end = np.nonzero(flips == -1)
    return np.stack([number, begin - REACH, end - 1 - REACH + LENGTH])

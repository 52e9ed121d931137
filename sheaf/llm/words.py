"""Words of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from sheaf.llm.seeds import Hasher

#: ASCII white space.
SPACES = b" \t\n\v\f\r"
#: Bytes hashed at a time; longer texts are cut between words.
PART = 1 << 20
#: Bytes of text that are worked on together.
GROUP = 1 << 21


@dataclass(frozen=True)
class Words:
    """Words in order: hash, number of their text, and number of marks before them."""

    hashes: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    #: The words themselves, as (part, first byte, end) to cut them from ``parts``.
    spans: np.ndarray
    parts: list[bytes]

    def bytes_at(self, i: int) -> bytes:
        part, begin, end = self.spans[:, i]
        return self.parts[part][begin:end]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (a permutation)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def groups(texts: Iterable[bytes], size: int = GROUP) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of whole texts of about ``size`` bytes, each with the number of its first text."""
    first, group, total = 0, [], 0
    for text in texts:
        group.append(text)
        total += len(text)
        if total >= size:
            yield first, group
            first, group, total = first + len(group), [], 0
    if group:
        yield first, group


class WordReader:
    """Cuts texts into words at ``spaces`` and ``marks``, with A-Z in lower case."""

    def __init__(self, spaces: bytes = SPACES, marks: bytes = b""):
        self._ends = bytes(set(spaces + marks))
        self._word = np.ones(256, bool)
        self._word[list(self._ends)] = False
        self._mark = np.zeros(256, bool)
        self._mark[list(marks)] = True
        self._hasher = Hasher(PART)

    def _parts(self, texts: list[bytes]) -> Iterator[tuple[list[int], list[int], bytes]]:
        """Numbers of texts, where each begins, and their bytes, ended by a line feed each."""
        numbers, begins, out, size = [], [], [], 0
        for number, text in enumerate(texts):
            begin = 0
            while begin <= len(text):
                end = len(text)
                if end - begin >= PART:
                    # Behind the last word that fits; a longer word stays whole.
                    end = max(text.rfind(c, begin, begin + PART - 1) for c in self._each_end()) + 1
                    if end <= begin:
                        later = [text.find(c, begin) for c in self._each_end()]
                        end = min((x for x in later if x >= 0), default=len(text) - 1) + 1
                part = text[begin:end] + (b"\n" if end == len(text) else b"")
                if out and size + len(part) > PART:
                    yield numbers, begins, b"".join(out)
                    numbers, begins, out, size = [], [], [], 0
                numbers.append(number)
                begins.append(size)
                out.append(part)
                size += len(part)
                begin = end if end < len(text) else len(text) + 1
        if out:
            yield numbers, begins, b"".join(out)

    def _each_end(self) -> list[bytes]:
        return [bytes([c]) for c in self._ends]

    def read(self, texts: list[bytes]) -> Words:
        hashes, text, piece, spans, parts, before = [], [], [], [], [], 0
        for numbers, begins, joined in self._parts(texts):
            data = np.frombuffer(joined.lower(), np.uint8)
            inside = np.zeros(len(data) + 2, np.int8)
            inside[1:-1] = self._word[data]
            edges = np.flatnonzero(np.diff(inside))
            first, end = edges[::2], edges[1::2]
            if len(data) >= len(self._hasher.up):
                self._hasher = Hasher(len(data))
            self._hasher.load(data)
            hashes.append(self._hasher.parts(first, end))
            text.append(np.array(numbers, np.int32)[np.searchsorted(begins, first, "right") - 1])
            marks = np.flatnonzero(self._mark[data])
            piece.append(before + np.searchsorted(marks, first))
            before += len(marks)
            spans.append(np.stack([np.full(len(first), len(parts)), first, end]))
            parts.append(joined.lower())
        if not parts:
            none = np.zeros(0, np.int64)
            return Words(none.view(np.uint64), none, none, np.zeros((3, 0), np.int64), [])
        return Words(
            np.concatenate(hashes), np.concatenate(text), np.concatenate(piece), np.concatenate(spans, 1), parts
        )

"""Byte-pair encoding and decoding of whole texts with a public word-level vocabulary.

Texts are normalised and cut into words as the vocabulary file prescribes.  The words of a
partition that were not met before are encoded together through a pair occurrence index: it
maps each pair of neighbouring symbols to all its positions, the active pairs are applied in
ascending rank, and each merge updates the lists of the pairs it makes.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: One word after another: contractions, letters, single digits, other signs; white space is dropped.
_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
_WORDS = regex.compile(_WORD.replace(r"\s", r"\p{White_Space}"))
#: ASCII and Latin letters, which normalisation leaves as they are but for case.
_LATIN_TEXT = re.compile("[\0-\x7f\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]*")


def _gather(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` numbered ``chosen``, one after another, and where each ends."""
    starts = np.append(0, ends[:-1])[chosen]
    sizes = ends[chosen] - starts
    new_ends = np.cumsum(sizes)
    shift = np.repeat(starts - (new_ends - sizes), sizes)
    return values[shift + np.arange(len(shift))], new_ends


def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of ascending places of a pair of equal symbols, those that do not overlap, from the left."""
    chosen, taken = [], -1
    for i, j in zip(at.tolist(), after[at].tolist()):
        if i != taken:
            chosen.append(i)
            taken = j
    return np.array(chosen)


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(shifted)) for b in range(256)]


class WordBpe:
    """A vocabulary file in the JSON format of the tokenizers library: lower case, word-end marks."""

    def __init__(self, path: str):
        self.path = path

    def __getstate__(self) -> dict:
        return {"path": self.path}

    @cached_property
    def _file(self) -> dict:
        with open(self.path, encoding="utf-8") as f:
            return json.load(f)

    @cached_property
    def _special(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in self._file["added_tokens"]}

    @cached_property
    def _ids(self) -> dict[str, int]:
        return self._file["model"]["vocab"]

    @cached_property
    def _tokens(self) -> np.ndarray:
        by_id = {i: t for t, i in (self._ids | self._special).items()}
        return np.array([by_id.get(i) for i in range(max(by_id) + 1)], object)

    @cached_property
    def _special_strings(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, self._special)) + ")")

    def _prepare(self, text: str) -> str:
        """``text``, or where it needs care its normalised words and special tokens, set apart by spaces."""
        if _LATIN_TEXT.fullmatch(text) and "<|" not in text:
            return text
        found = []
        for i, part in enumerate(self._special_strings.split(text)):
            if i % 2:
                found.append(part)
            elif part:
                # Each character is lowered by itself: str.lower() would treat a final sigma apart.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += _WORDS.findall(part)
        return " ".join(found)

    @cached_property
    def _merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mergeable pairs as sorted keys with their ranks; per rank, the pair and what it makes."""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in self._file["model"]["merges"])
        ids = self._ids
        by_rank = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64)
        keys = by_rank[:, 0] << 32 | by_rank[:, 1]
        order = np.argsort(keys)
        return keys[order], order, by_rank

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 where the two never merge."""
        keys, ranks, _ = self._merges
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, ranks[at], -1)

    @cached_property
    def _letters(self) -> np.ndarray:
        """Ids of each byte inside a word and, in the second row, at its end."""
        chars = _byte_characters()
        return np.array([[self._ids[c + end] for c in chars] for end in ("", "</w>")], np.int64)

    def _merge(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, merged together through one pair occurrence index, and where each word ends."""
        ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)
        if not len(ends) or not ends[-1]:
            return np.zeros(0, np.int64), ends
        data = np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()), np.uint8)
        symbol = self._letters[0][data]
        symbol[ends - 1] = self._letters[1][data[ends - 1]]
        # Neighbours of each position inside its word; the last place stands for "none".
        none = len(symbol)
        after, before = np.arange(1, none + 2), np.arange(-1, none)
        after[ends - 1] = none
        before[np.r_[0, ends[:-1]]] = none
        after[none] = before[none] = none
        symbol = np.append(symbol, -1)

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            """Enter the pairs that start at ``places`` under their ranks."""
            ranks = self._ranks(symbol[places], symbol[after[places]])
            keep = np.flatnonzero((ranks >= 0) & (places < none))
            if not len(keep):
                return
            order = keep[np.argsort(ranks[keep], kind="stable")]
            ranks, places = ranks[order], places[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ranks)]):
                rank = int(ranks[begin])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[begin:end])

        add(np.arange(none))
        while active:
            rank = heapq.heappop(active)
            left, right, made = self._merges[2][rank]
            found = index.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            # An earlier merge may have taken one of the two symbols.
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right and len(at) > 1:
                at = _apart(np.sort(at), after)
            gone = after[at]
            symbol[at], symbol[gone] = made, -1
            after[at] = after[gone]
            before[after[at]] = at
            before[none] = none
            add(np.concatenate([before[at], at]))
        left = np.flatnonzero(symbol >= 0)
        return symbol[left], np.searchsorted(left, ends)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        lowered = pc.utf8_lower(pa.array(map(self._prepare, texts), pa.string()))
        # Whatever white space separates is encoded once, and so is each word inside.
        split = pc.ascii_split_whitespace(lowered)
        pieces = split.flatten().dictionary_encode()
        apart = pc.replace_substring_regex(pieces.dictionary, f"({_WORD})", r"\1 ")
        cut = pc.ascii_split_whitespace(apart)
        words = cut.flatten().dictionary_encode()
        ids, ends = self._merge(words.dictionary)
        ids, ends = _gather(ids, ends, words.indices.to_numpy())
        piece_ends = np.append(0, ends)[cut.offsets.to_numpy()[1:]]
        for string, special in self._special.items():
            at = pc.index(pieces.dictionary, string).as_py()
            if at >= 0:
                ids = np.insert(ids, piece_ends[at], special)
                piece_ends[at:] += 1
                # Its own letters, encoded above, are left out.
                begin = piece_ends[at - 1] if at else 0
                ids = np.delete(ids, np.s_[begin : piece_ends[at] - 1])
                piece_ends[at:] -= piece_ends[at] - 1 - begin
        ids, ends = _gather(ids, piece_ends, pieces.indices.to_numpy())
        packed = ids.astype("<u4").tobytes()
        cuts = (4 * np.append(0, ends)[split.offsets.to_numpy()]).tolist()
        return [packed[i:j] for i, j in zip(cuts, cuts[1:])]

    def decode(self, packed: bytes) -> str:
        """The tokens of packed ids, joined by spaces, as the library does for a file without decoder."""
        return " ".join(self._tokens[np.frombuffer(packed, "<u4")])


#: Characters encoded at a time; a longer text is encoded by itself, whole.
_CHUNK = 2_500_000


def vocabulary(spark: SparkSession, path: str) -> WordBpe:
    """The vocabulary at ``path`` (readable by the driver), sent to every executor with the job."""
    spark.sparkContext.addFile(path)
    return _Shipped(os.path.basename(path))


class _Shipped(WordBpe):
    @cached_property
    def _file(self) -> dict:
        with open(SparkFiles.get(self.path), encoding="utf-8") as f:
            return json.load(f)


def _chunks(batch: pa.Array) -> Iterator[list[str]]:
    """The texts of ``batch`` in groups of about ``_CHUNK`` characters; NULL ones are empty."""
    part, size = [], 0
    for value in batch:
        part.append(value.as_py() or "")
        size += len(part[-1])
        if size >= _CHUNK:
            yield part
            part, size = [], 0
            # Else the worker keeps the memory of its largest chunk.
            pa.default_memory_pool().release_unused()
    if part:
        yield part


def encode(text: Column, bpe: WordBpe) -> Column:
    """Token ids of whole texts, packed as little-endian unsigned 32-bit integers.

    No special tokens are added; their strings in a text become their ids.  NULL and
    empty texts have no tokens.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in _chunks(batch):
                yield pa.array(bpe.encode(part), pa.binary())

    return F.arrow_udf(run, "binary")(text)


def decode(ids: Column, bpe: WordBpe) -> Column:
    """Text of packed token ids; NULL ids give an empty text."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([bpe.decode(x.as_py() or b"") for x in batch], pa.string())

    return F.arrow_udf(run, "string")(ids)


def encode_and_decode(text: Column, bpe: WordBpe) -> Column:
    """The ``ids`` of whole texts as ``encode`` packs them, with the ``text`` that ``decode`` makes of these.

    Both are made by the same worker, so a task holds one vocabulary and one chunk at a time.
    """
    fields = [pa.field("ids", pa.binary()), pa.field("text", pa.string())]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in _chunks(batch):
                ids = bpe.encode(part)
                texts = pa.array(map(bpe.decode, ids), pa.string())
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), texts], fields=fields)

    return F.arrow_udf(run, "struct<ids:binary,text:string>")(text)

"""Hashes of all words of an Arrow batch of texts, computed with whole-array numpy steps.

A word is a run of bytes other than space and the control characters 9 to 13;
the letters A-Z count as a-z. Texts are read in blocks, so that the working
memory does not grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20

_rng = np.random.default_rng(20240501)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return np.random.default_rng(seed).integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n - 1, _BASE)), dtype=np.uint64)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each begins (one more entry for the end). Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), at


def _blocks(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts at white space or where a text begins, about ``BLOCK`` bytes apart."""
    begin, end = int(at[0]), int(at[-1])
    while begin < end:
        cut = min(end, begin + BLOCK)
        while cut < end:
            text_end = int(at[np.searchsorted(at, cut)])
            ahead = np.flatnonzero(_SPACE[data[cut : min(text_end, cut + BLOCK)]])
            if len(ahead):
                cut += int(ahead[0])
                break
            cut = min(text_end, cut + BLOCK)
            if cut == text_end:
                break
        yield begin, cut
        begin = cut


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every word: its hash, its first byte, and its length in bytes."""
    hashes, firsts, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    powers = _powers(64)
    for begin, end in _blocks(data, at):
        part = data[begin:end]
        space = _SPACE[part]
        first = ~space
        first[1:] &= space[:-1]
        inner = at[(at > begin) & (at < end)] - begin
        first[inner] |= ~space[inner]
        starts = np.flatnonzero(first)
        if not len(starts):
            continue
        sizes = np.diff(np.append(starts, len(part)))
        place = np.arange(starts[0], len(part)) - np.repeat(starts, sizes)
        if place.max() >= len(powers):
            powers = _powers(int(place.max()) + 1)
        values = _BYTE[part[starts[0] :]] * powers[place]
        values[space[starts[0] :]] = 0
        hashes.append(mix(np.add.reduceat(values, starts - starts[0])))
        firsts.append(starts + begin)
        lengths.append(np.add.reduceat((~space[starts[0] :]).astype(np.int64), starts - starts[0]))
    return np.concatenate(hashes), np.concatenate(firsts), np.concatenate(lengths)


def word_bounds(firsts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each text, the index of its first word; one more entry for the end."""
    return np.searchsorted(firsts, at)


def slices(batch: pa.RecordBatch, column: str, most: int = 4 * BLOCK) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``most`` bytes of text each; a longer text is alone."""
    _, at = utf8(batch.column(column))
    row = 0
    while row < len(batch):
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end

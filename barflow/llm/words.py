"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than ASCII white space, and A-Z count as
a-z. Its hash is a sum over its bytes, so it is the difference of two running
sums over the text and no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts whose words are held at once where every word takes many bytes.
SOME_TEXTS = 500
#: Bytes that are hashed at once.
_SPAN = 1 << 15

# Folds A-Z to a-z and ASCII white space to 0.
_FOLD = bytes(0 if b in b" \t\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b or 1 for b in range(256))
_BASE = 0x9E3779B97F4A7C15


def some_at_a_time(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``SOME_TEXTS``, without copying them."""
    for batch in batches:
        for at in range(0, batch.num_rows, SOME_TEXTS):
            yield batch.slice(at, SOME_TEXTS)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Words(NamedTuple):
    """``hashes`` of all texts' words; text ``i`` has those from ``first[i]`` to before ``first[i + 1]``.

    ``endings`` holds each word's last two bytes.
    """

    hashes: np.ndarray
    endings: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_UP, _DOWN = _powers(_BASE, _SPAN + 1), _powers(pow(_BASE, -1, 1 << 64), _SPAN + 1)


def hashed_words(column: pa.Array) -> Words:
    """The words of a text column; a null text has none."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.uint16), np.zeros(len(column) + 1, np.int64))
    # Where a word may begin or end: next to white space and between texts.
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    data = np.frombuffer(data.tobytes().translate(_FOLD), np.uint8)
    space = data == 0
    edge[1:] |= space
    starts = np.flatnonzero(edge[:-1] & ~space)
    edge[:-1] |= space
    edge[offsets] = True
    stops = np.flatnonzero(edge[1:] & ~space) + 1
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        base = starts[done]
        upto = max(done + 1, int(np.searchsorted(stops, base + _SPAN, side="right")))
        if stops[upto - 1] - base > _SPAN:  # one word longer than a span
            hashes[done] = _long_word(data[base:stops[done]])
        else:
            part = data[base:stops[upto - 1]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * _UP[:len(part)], out=sums[1:])
            begin = starts[done:upto] - base
            hashes[done:upto] = (sums[stops[done:upto] - base] - sums[begin]) * _DOWN[begin]
        done = upto
    endings = data[stops - 1].astype(np.uint16)
    endings |= np.where(stops - starts > 1, data[stops - 2], 0).astype(np.uint16) << np.uint16(8)
    return Words(mix(hashes), endings, np.searchsorted(starts, offsets))


def _long_word(data: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for at in range(0, len(data), _SPAN):
        part = data[at:at + _SPAN]
        total += scale * int((part * _UP[:len(part)]).sum(dtype=np.uint64))
        scale = scale * pow(_BASE, len(part), 1 << 64) % (1 << 64)
    return np.uint64(total % (1 << 64))

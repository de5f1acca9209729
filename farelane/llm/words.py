"""Words and word shingles of texts as hashes, computed on whole Arrow batches.

A word is a run of ASCII letters and digits and of any non-ASCII characters, in
lower case; everything else separates words. So a changed capital, full stop or
line break leaves the words of a text as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Bytes hashed at once; also where an endless word is cut.
BLOCK_BYTES = 1 << 18
#: Texts are taken together up to about this many bytes.
GROUP_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def _powers(base: int) -> np.ndarray:
    powers = np.full(BLOCK_BYTES + 1, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


POWERS = _powers(_BASE)
INVERSE_POWERS = _powers(pow(_BASE, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE_CODES = mix(np.arange(1001, 1001 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


class WordGroup(NamedTuple):
    """The words of consecutive texts: those of text ``first + i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    first: int
    hashes: np.ndarray
    offsets: np.ndarray


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of ``data``, block by block."""
    starts, hashes, begin = [], [], 0
    while begin < len(data):
        block = data[begin : begin + BLOCK_BYTES]
        inside = _IS_WORD[block]
        if begin + len(block) < len(data) and inside[-1]:
            outside = np.flatnonzero(~inside[-4096:])
            outside = outside + max(0, len(block) - 4096) if len(outside) else np.flatnonzero(~inside)
            if len(outside):  # the last word goes on in the next block
                block, inside = block[: outside[-1] + 1], inside[: outside[-1] + 1]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[block] * POWERS[: len(block)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * INVERSE_POWERS[first]))
        starts.append(first + begin)
        begin += len(block)
    if not starts:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def word_groups(texts: pa.Array) -> Iterator[WordGroup]:
    """The words of ``texts`` (NULL: none), about a megabyte of text at a time."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        limit = (ends[first - 1] if first else 0) + GROUP_BYTES
        last = max(first + 1, int(np.searchsorted(ends, limit, side="right")))
        part = pc.utf8_lower(pc.fill_null(texts[first:last], "").cast(pa.large_string()))
        part = pc.binary_join_element_wise(part, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
        _, offsets, data = part.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[part.offset : part.offset + len(part) + 1]
        raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
        starts, hashes = _word_hashes(raw)
        yield WordGroup(first, hashes, np.searchsorted(starts, bounds - bounds[0]))
        first = last


def shingle_hashes(group: WordGroup) -> np.ndarray:
    """Hash of the shingle that starts at each word; 0 where fewer than five words are left of the text."""
    hashes, count = np.zeros(len(group.hashes), dtype=np.uint64), len(group.hashes) - SHINGLE_WORDS + 1
    if count > 0:
        total = np.zeros(count, dtype=np.uint64)
        for place in range(SHINGLE_WORDS):
            total += group.hashes[place : place + count] * _PLACE_CODES[place]
        hashes[:count] = mix(total) | np.uint64(1)
    for back in range(1, SHINGLE_WORDS):
        tails = group.offsets[1:] - back
        hashes[tails[tails >= group.offsets[:-1]]] = 0
    return hashes


def word_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every word in ``text``, in the order of its hashes."""
    return [word.span() for word in re.finditer(r"(?:[0-9A-Za-z]|[^\x00-\x7f])+", text)]

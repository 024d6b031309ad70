"""Vectorised hashing of words and of runs of words.

A word is a run of ASCII letters, digits and non-ASCII characters, compared in lower case; all
else separates words. Hashes are 64-bit, equal on every machine, and computed for a whole text
at once rather than word by word.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_SLICE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[ord("0") : ord("9") + 1] = True
_WORD_BYTE[ord("a") : ord("z") + 1] = True
_WORD_BYTE[128:] = True
#: Separators weigh nothing, so a word's sum may run on to the next word's start.
_WEIGHT = np.where(_WORD_BYTE, np.arange(1, 257), 0).astype(np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, _SLICE)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _SLICE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def _slice_hashes(data: np.ndarray) -> np.ndarray:
    inside = _WORD_BYTE[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if inside[0]:
        starts = np.concatenate(([0], starts))
    if not len(starts):
        return np.empty(0, np.uint64)
    n = len(data)
    power, inverse = (
        (_POWER, _INVERSE)
        if n <= _SLICE
        else (_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))
    )
    return mix(np.add.reduceat(_WEIGHT[data] * power[:n], starts) * inverse[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the text, in order; empty for null or wordless text."""
    if not text:
        return np.empty(0, np.uint64)
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) <= _SLICE:
        return _slice_hashes(data)
    gaps = np.flatnonzero(~_WORD_BYTE[data])
    parts, start = [], 0
    while start < len(data):
        end = start + _SLICE
        if end >= len(data):
            end = len(data)
        else:  # the last separator in reach, or the first beyond an overlong word
            k = np.searchsorted(gaps, end)
            if k and gaps[k - 1] > start:
                end = int(gaps[k - 1])
            else:
                end = int(gaps[k]) if k < len(gaps) else len(data)
        parts.append(_slice_hashes(data[start:end]))
        start = end
    return np.concatenate(parts)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of ``size`` words, in order; a shorter text is a single run."""
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.uint64)
    n = len(words) - size + 1
    total = words[:n].copy()
    for k in range(1, size):
        total = total * _STEP + words[k : k + n]
    return mix(total)


def label_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Make every element distinct: the second, third ... occurrence of a hash gets its own."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    if new.all():
        return hashes
    first = np.flatnonzero(new)
    nth = np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))
    out = hashes.copy()
    again = nth > 0
    out[order[again]] = mix(ordered[again] + nth[again].astype(np.uint64) * _STEP)
    return out

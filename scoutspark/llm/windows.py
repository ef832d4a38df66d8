"""Rolling fingerprints over token sequences, vectorised with numpy.

A token is one byte or one word, held as a 64-bit number.  The functions work
on many documents laid end to end and never let a window cross a document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Odd multiplier of the polynomial fingerprint (arithmetic modulo 2**64).
BASE = 0x9E3779B97F4A7C15
#: One random 64-bit number per byte value.
BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
#: Low bits of a packed minimum that hold a position within one batch.
POSITION_MASK = np.uint64((1 << 31) - 1)


class Runs(NamedTuple):
    """Maximal runs of consecutive windows that share their anchor."""

    first: np.ndarray  #: start of the run's first window
    last: np.ndarray  #: start of the run's last window
    anchor: np.ndarray  #: fingerprint of the anchor's tokens
    content: np.ndarray  #: fingerprint of all tokens the run covers
    place: np.ndarray  #: position of the anchor


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def fingerprints(tokens: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of the ``width`` tokens from every start position."""
    size = len(tokens) - width + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    total, done, power, block = None, 0, 1, tokens
    while True:
        if width & power:
            part = block[done : done + size]
            shift = np.uint64(pow(BASE, power, 2**64))
            total = part.copy() if total is None else total * shift + part
            done += power
        if done == width:
            return mix(total)
        shift = np.uint64(pow(BASE, power, 2**64))
        block = block[:-power] * shift + block[power:]
        power *= 2


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum over ``width`` consecutive values from every start position."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def window_starts(lengths: np.ndarray, width: int) -> np.ndarray:
    """Start positions whose window stays inside its document."""
    ends = np.cumsum(lengths)
    inside = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int32)
    keep = lengths >= width
    np.add.at(inside, (ends - lengths)[keep], 1)
    np.add.at(inside, (ends - width + 1)[keep], -1)
    return np.flatnonzero(np.cumsum(inside))


def anchored_runs(tokens: np.ndarray, lengths: np.ndarray, width: int, anchor: int):
    """Window fingerprints and the runs of windows that share an anchor.

    A window's anchor is the ``anchor``-token piece inside it with the smallest
    fingerprint, the leftmost of equal ones.  It depends on the window's
    content alone, so equal windows have equal anchors wherever they stand.
    """
    starts = window_starts(lengths, width)
    names = fingerprints(tokens, width)
    if not len(starts):
        none = np.empty(0, np.int64)
        return names, Runs(none, none, names[:0], names[:0], none)
    pieces = fingerprints(tokens, anchor)
    packed = (pieces & ~POSITION_MASK) | np.arange(len(pieces), dtype=np.uint64)
    smallest = sliding_minimum(packed, width - anchor + 1)[starts]
    owner = (smallest & POSITION_MASK).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], np.diff(owner) != 0]))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    length = (last - first).astype(np.uint64)
    content = mix(names[first] + mix(names[last] + length * np.uint64(BASE)))
    return names, Runs(first, last, pieces[owner[new]], content, owner[new])


class Words(NamedTuple):
    """Words of documents laid end to end."""

    codes: np.ndarray  #: fingerprint of each word
    starts: np.ndarray  #: byte position of each word's first byte
    ends: np.ndarray  #: byte position after each word's last byte
    counts: np.ndarray  #: number of words per document


#: Bytes that stand between words: blank, tab and line ends.
BLANKS = np.isin(np.arange(256), [32, *range(9, 14)])
#: All ASCII bytes but letters, for words that consist of letters alone.
NO_LETTERS = (np.arange(256) < 128) & ~np.isin(np.arange(256) | 32, np.arange(97, 123))
#: Each byte in lower case (A-Z only).
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def split_words(text: np.ndarray, lengths: np.ndarray, between: np.ndarray = BLANKS) -> Words:
    """Split UTF-8 bytes into the words that stand between some bytes."""
    blank = between[text]
    edge = np.zeros(len(text) + 1, bool)
    edge[np.cumsum(lengths)] = True
    edge[0] = True
    word = ~blank
    before = np.concatenate([[False], word[:-1]]) & ~edge[:-1]
    after = np.concatenate([word[1:], [False]]) & ~edge[1:]
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
    if not len(starts):
        return Words(np.empty(0, np.uint64), starts, ends, np.diff(bounds))
    sizes = ends - starts
    place = np.arange(len(text))
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(text))))
    powers = np.multiply.accumulate(np.full(int(sizes.max()) + 1, BASE, np.uint64))
    values = np.where(blank, np.uint64(0), BYTE_CODES[text] * powers[np.minimum(place, len(powers) - 1)])
    return Words(mix(np.add.reduceat(values, starts) + sizes.astype(np.uint64)), starts, ends, np.diff(bounds))

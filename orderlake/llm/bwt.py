"""Repeated strings of a given length, found on a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

#: Stands between texts; no UTF-8 text holds this byte.
SEPARATOR = 0xFF


#: Texts below this length are sorted faster: two ranks and a place fit into 63 bits.
SHORT = 1 << 21


def _order(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Places sorted by ``high``, then ``low``; both below ``SHORT`` for short texts."""
    if len(high) >= SHORT:
        return np.lexsort((low, high))
    return np.sort(high << 42 | low << 21 | np.arange(len(high))) & (SHORT - 1)


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Start of each suffix, sorted by the first ``depth`` bytes at least."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(4, np.uint8)]).astype(np.int64)
    high, low = padded[:n] << 8 | padded[1 : n + 1], padded[2 : n + 2] << 8 | padded[3 : n + 3]
    known = 4
    while True:
        order = _order(high, low)
        h, l = high[order], low[order]
        rank = np.zeros(n, np.int64)
        rank[order[1:]] = np.cumsum((h[1:] != h[:-1]) | (l[1:] != l[:-1]))
        if known >= depth or rank[order[-1]] == n - 1:
            return order
        # twice as many bytes: the rank here and the rank ``known`` bytes on, 0 at the end
        high, low = rank, np.zeros(n, np.int64)
        low[: max(n - known, 0)] = rank[known:] + 1
        known *= 2


class WaveletMatrix:
    """Counts the bytes of a text in front of any place, one bit at a time."""

    def __init__(self, text: np.ndarray):
        self.zeros = []
        for bit in range(7, -1, -1):
            ones = (text >> bit & 1).astype(bool)
            before = np.zeros(len(text) + 1, np.int32)
            np.cumsum(~ones, out=before[1:], dtype=np.int32)
            self.zeros.append(before)
            text = np.concatenate([text[~ones], text[ones]])
        byte, first, _ = self.split(np.zeros(1, np.int32), np.array([len(text)], np.int32))
        self.first = np.zeros(256, np.int32)
        self.first[byte] = first

    def split(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each interval and each byte in it: the byte, and where its
        occurrences of that byte lie when the text is grouped by byte."""
        byte = np.zeros(len(left), np.int32)
        for zeros in self.zeros:
            l, r = zeros[left], zeros[right]
            all_zeros = zeros[-1]
            none, some = r > l, right - r > left - l
            byte = np.concatenate([byte[none] << 1, byte[some] << 1 | 1])
            left, right = (
                np.concatenate([l[none], (left - l + all_zeros)[some]]),
                np.concatenate([r[none], (right - r + all_zeros)[some]]),
            )
        return byte, left, right


def repeated_starts(text: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """Where in ``text`` a string of ``length`` bytes starts whose places weigh
    two or more together. Places of weight 0 don't count; ``weights`` must be 0
    where fewer than ``length`` bytes are left before the next separator.

    Common prefixes of neighbouring sorted suffixes come out in increasing order:
    starting from the empty string, the interval of suffixes that begin with a
    string is extended by each byte in front of it, one more byte in each step.
    Where an interval ends at a border not met before, the suffixes beside that
    border share exactly as many bytes as the steps so far. After ``length``
    steps, the suffixes between two met borders share ``length`` bytes or more."""
    order = sorted_suffixes(text, length)
    transformed = text[order - 1]  # the byte before each suffix
    matrix = WaveletMatrix(transformed)
    begins = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=256))]).astype(np.int32)
    border = np.zeros(len(text) + 1, bool)
    border[[0, -1]] = True
    left, right = np.zeros(1, np.int32), np.array([len(text)], np.int32)
    for step in range(length):
        byte, left, right = matrix.split(left, right)
        shift = begins[byte] - matrix.first[byte]
        left, right = left + shift, right + shift
        # strings over a separator are no matches; the last byte's interval ends the text
        new = (byte != SEPARATOR) & (~border[right] | (step == 0))
        left, right = left[new], right[new]
        border[right] = True
        if not len(left):
            break
    group = np.cumsum(border[:-1]) - 1
    together = np.bincount(group, weights[order])
    out = np.zeros(len(text), bool)
    out[order] = (together[group] >= 2) & (weights[order] > 0)
    return out

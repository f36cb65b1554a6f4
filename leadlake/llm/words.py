"""Words and word shingles of whole batches of texts as 64-bit hashes, without a Python loop over words.

A word is a run of ASCII letters and digits and of any non-ASCII characters, in lower case. The bytes of many
texts lie in one array; a running polynomial sum gives every word's hash from its two ends. Texts of any script go
through separated first, which sets spaces at the borders that this rule does not see.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np

SLICE_BYTES = 1 << 20
U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=U)
_IS_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_GRAM_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=U) | U(1)
_powers: dict[int, np.ndarray] = {}
#: Characters of Thai, Lao, Tibetan, Myanmar, Khmer, Japanese, Bopomofo, Yi and Chinese, which are written without spaces between words.
_ALONE = re.compile(
    "[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u312f\u31a0-\u31bf\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\ua000-\ua48f\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; kept for the largest n asked for so far."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES + 4096), U(base))
        steps[0] = U(1)
        table = _powers[base] = np.cumprod(steps)
    return table


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over all 64 places."""
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


class _Spaced(dict):
    """What each character beyond ASCII is written as, by its kind."""

    def __missing__(self, c: str) -> str:
        self[c] = " " if unicodedata.category(c)[0] in "PSZ" else f" {c} " if _ALONE.match(c) else c
        return self[c]


_BEYOND_ASCII = re.compile(r"[^\x00-\x7f]")
_SPACED = _Spaced()


def separated(text: str | None) -> str | None:
    """text with spaces for punctuation beyond ASCII and around each character of scripts that have none between words."""
    if not isinstance(text, str) or text.isascii():
        return text
    return _BEYOND_ASCII.sub(lambda m: _SPACED[m[0]], text)


@dataclass
class Words:
    """Words of consecutive texts: text i has words offsets[i] to offsets[i + 1]."""

    first: int
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_offsets: np.ndarray
    _sums: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def beginnings(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """(positions of words longer than n_bytes, hashes of their first n_bytes)."""
        at = np.flatnonzero(self.ends - self.starts > n_bytes)
        return at, self._hash(self.starts[at], self.starts[at] + n_bytes)

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * _power_table(_INVERSE, len(self._sums))[starts])


def lower_bytes(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def slices(texts: Iterable[str | None], is_word: np.ndarray = _IS_WORD, to_bytes: Callable[[str], bytes] = lower_bytes) -> Iterator[Words]:
    """The words of all texts, a bounded number of bytes at a time; null counts as empty. is_word tells for each byte whether it belongs to a word."""
    part: list[bytes] = []
    size = first = 0
    for i, text in enumerate(texts):
        raw = to_bytes(text) if isinstance(text, str) else b""
        if part and size + len(raw) > SLICE_BYTES:
            yield _words(part, first, is_word)
            part, size, first = [], 0, i
        part.append(raw)
        size += len(raw) + 1
    if part:
        yield _words(part, first, is_word)


def _words(part: list[bytes], first: int, is_word: np.ndarray) -> Words:
    data = np.frombuffer(b" ".join(part) + b" ", dtype=np.uint8)
    text_offsets = np.concatenate([[0], np.cumsum([len(x) + 1 for x in part])])
    inside = is_word[data]
    turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        turns = np.concatenate([[0], turns])
    starts, ends = turns[0::2], turns[1::2]
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    words = Words(first, np.searchsorted(starts, text_offsets), np.empty(0, U), starts, ends, data, text_offsets, sums)
    words.hashes = words._hash(starts, ends)
    return words


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on, across text borders too; n - 1 fewer than words."""
    total = np.zeros(max(0, len(hashes) - n + 1), U)
    for k in range(n):
        total += hashes[k : k + len(total)] * _GRAM_FACTORS[k]
    return mixed(total)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets by text) of all n-word shingles. A text of fewer words has one shingle, of all its words; one without words has none."""
    counts = np.diff(words.offsets)
    every = grams(words.hashes, n)
    keep = np.ones(len(words.hashes), bool)
    for back in range(1, n):  # the last n - 1 words of a text begin no shingle
        at = words.offsets[1:] - back
        keep[at[counts >= back]] = False
    found = np.zeros(len(words.hashes), U)
    found[: len(every)] = every
    short = np.flatnonzero((counts > 0) & (counts < n))
    for i in short:
        own = words.hashes[words.offsets[i] : words.offsets[i + 1]]
        found[words.offsets[i]] = grams(own, len(own))[0]
        keep[words.offsets[i]] = True
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    return found[keep], np.concatenate([[0], np.cumsum(sizes)])

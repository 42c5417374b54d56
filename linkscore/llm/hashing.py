"""Hashes of words and word windows, a whole text at a time in numpy.

For jobs that run Python anyway this costs a small part of hashing word by
word.  Hashes have 64 bits and depend only on the characters.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)

# Value of each UTF-8 byte inside a word: 0 ends the word, A-Z count as a-z.
BYTE_VALUES = np.arange(1, 257, dtype=np.uint64)
BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]

# The same, but ASCII punctuation ends a word too.
LETTER_VALUES = BYTE_VALUES.copy()
LETTER_VALUES[[i for i in range(128) if not chr(i).isalnum()]] = 0


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * MIX
    values = (values ^ (values >> np.uint64(27))) * BASE
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None, byte_values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """One hash for each word between ASCII blanks, A-Z lower-cased; none for null."""
    values = byte_values[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    inside = values > 0
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(np.append(starts, len(values)))
    place = np.arange(starts[0], len(values)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), BASE))
    return mixed(np.add.reduceat(values[starts[0]:] * powers[place], starts - starts[0]))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; of all words together when there are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, np.uint64(size))
    for k in range(size):
        total = total * BASE + words[k:k + count]
    return mixed(total)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The distinct window hashes of ``text``, ascending."""
    found = np.sort(window_hashes(word_hashes(text), size))
    return found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found

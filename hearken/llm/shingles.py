"""Word shingles of whole texts as 64-bit hashes, made in bulk with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
#: Bytes hashed at once; a longer word is hashed whole.
CHUNK_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64, a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64."""
    both = []
    for base in (BASE, INVERSE):
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word in order; words are parted by ASCII white space, A-Z counts as a-z."""
    data = b" ".join(text.encode("utf-8", "surrogatepass").lower().split())
    hashes, at = [], 0
    while at < len(data):
        end = data.find(b" ", at + CHUNK_BYTES)
        end = len(data) if end < 0 else end
        part = np.frombuffer(data, np.uint8, end - at, at)
        size = 1 << max(12, int(len(part)).bit_length())
        powers, inverses = _powers(size)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers[:len(part)], out=sums[1:])
        gaps = np.flatnonzero(part == 32)
        starts, ends = np.append(0, gaps + 1), np.append(gaps, len(part))
        hashes.append(mix((sums[ends] - sums[starts]) * inverses[starts]))
        at = end + 1
    return np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, in order, from the words' hashes."""
    runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size if len(runs) else 0):
        runs = runs * BASE + words[i:i + len(runs)]
    return mix(runs + np.uint64(size))


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; fewer words make one run, none make none."""
    hashes = word_hashes(text or "")
    return np.unique(run_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes

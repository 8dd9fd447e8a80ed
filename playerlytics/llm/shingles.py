"""Sets of word n-grams as sorted arrays of hashes, and small summaries of them."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: Iterable[str | None], n: int) -> list[np.ndarray]:
    """The distinct runs of ``n`` words of each text, as sorted unsigned 64-bit hashes.

    Words are separated by ASCII white space, and A-Z count as a-z. A text with fewer than
    ``n`` words has one run of all of them; one without words, or None, has none.
    """
    words = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    flat = [w for own in words for w in own]
    if not flat:
        return [np.empty(0, np.uint64) for _ in words]
    codes, distinct = pd.factorize(np.array(flat, dtype=object))
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct], np.uint64)[codes]
    runs = hashes[: max(0, len(hashes) - n + 1)].copy()
    for k in range(1, n):
        runs = runs * _FACTOR + hashes[k : k + len(runs)]
    runs, out, at = _mix(runs), [], 0
    for own in words:
        if len(own) >= n:
            out.append(np.unique(runs[at : at + len(own) - n + 1]))
        else:
            out.append(np.array([xxhash.xxh3_64_intdigest(b" ".join(own))] if own else [], np.uint64))
        at += len(own)
    return out


def set_number(items: np.ndarray) -> int:
    """A signed 64-bit number for the set; different sets share one with a chance of 2 ** -64."""
    return xxhash.xxh3_64_intdigest(items.tobytes()) - (1 << 63)


def parity_bits(items: np.ndarray) -> bytes:
    """For each of 64 or more residues whether an odd number of items has it.

    The bits in which two such summaries differ are at most the items in which the sets differ.
    """
    size = max(64, 1 << (len(items) - 1).bit_length())
    odd = np.bincount((items & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound, from their parity bits, on the number of items that only one of two sets has."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())

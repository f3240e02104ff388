"""MinHash band keys for sets of integer ids, vectorised with numpy.

Spark has no MinHash over array columns, and expressing one hash function
per lambda is slow, so this helper runs over Arrow batches: every element
of every set in the batch is hashed with all seeded hash functions at
once, the minimum per set is taken with a segmented reduction, and each
band's minima are folded into one 64-bit key.  It touches one batch of
rows at a time; Spark partitions the sets and joins the keys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 24 bands of 6 MinHash values: a pair with J = 0.8 is missed with
# probability (1 - 0.8^6)^24, about 6e-4; one with J = 0.3 becomes a
# candidate with probability about 0.017.
BANDS = 24
ROWS_PER_BAND = 6
SEED = 20260901

_INDEX_BITS = 20  # low bits of a packed minimum hold the element's place in its set
_INDEX_MASK = np.uint64((1 << _INDEX_BITS) - 1)


def _mix(z: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection on 64-bit words."""
    z = z ^ (z >> np.uint64(30))
    z = z * np.uint64(0xBF58476D1CE4E5B9)
    z = z ^ (z >> np.uint64(27))
    z = z * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _seeds(count: int) -> np.ndarray:
    return np.random.default_rng(SEED).integers(0, 2**63, size=count, dtype=np.uint64)


def band_keys_of(sets: list, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> list:
    """Band keys of each set (a sequence of distinct ints); None for a band
    whose minima all come from one element, or for a set too short."""
    count = bands * rows
    lengths = np.fromiter((len(s) for s in sets), dtype=np.int64, count=len(sets))
    out: list = [[None] * bands for _ in sets]
    live = np.flatnonzero(lengths > 0)
    if live.size == 0:
        return out
    flat = np.concatenate([np.asarray(sets[i], dtype=np.int64) for i in live]).view(np.uint64)
    starts = np.concatenate(([0], np.cumsum(lengths[live])[:-1]))
    local = (np.arange(flat.size) - np.repeat(starts, lengths[live])).astype(np.uint64)
    with np.errstate(over="ignore"):
        hashed = _mix(flat[:, None] ^ _seeds(count)[None, :])
        packed = (hashed & ~_INDEX_MASK) | local[:, None]
        minima = np.minimum.reduceat(packed, starts, axis=0)
        chosen = flat[starts[:, None] + (minima & _INDEX_MASK).astype(np.int64)]
        chosen = chosen.reshape(live.size, bands, rows)
        informative = (chosen != chosen[:, :, :1]).any(axis=2)
        keys = _mix(np.arange(bands, dtype=np.uint64)[None, :] + np.uint64(SEED))
        keys = np.broadcast_to(keys, (live.size, bands)).copy()
        for r in range(rows):
            keys = _mix(keys ^ chosen[:, :, r])
    signed = keys.view(np.int64)
    for j, i in enumerate(live):
        out[i] = [int(k) if ok else None for k, ok in zip(signed[j], informative[j])]
    return out


@F.pandas_udf(T.ArrayType(T.LongType()))
def band_keys(sets: pd.Series) -> pd.Series:
    """Band keys of each array<bigint> set (see ``band_keys_of``)."""
    values = [[] if s is None else list(s) for s in sets]
    return pd.Series(band_keys_of(values))

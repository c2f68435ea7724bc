"""Fingerprint documents by a digest of hashed byte triplets, and tell how alike two digests are."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

#: Hashed triplets are counted in this many buckets.
BUCKETS = 256
#: A triplet joins a byte with those so many places after it. Wide gaps tell texts apart
#: that are written in the same language, since they see past its common syllables.
GAPS = (4, 9)
#: Steps of the length code for each doubling of a text's length.
LENGTH_STEPS = 8
#: Difference that one step of length adds, and the most that length can add.
STEP_DIFFERENCE, MOST_LENGTH_DIFFERENCE = 2, 80
#: Mean difference of a bucket's quartile between two texts that have nothing in common.
UNRELATED = 1.25


def triplet_counts(data: bytes) -> np.ndarray:
    """How many byte triplets of a text fall into each bucket; zeros follow its end."""
    last = max(GAPS)
    codes = np.frombuffer(data + bytes(last), np.uint8).astype(np.uint32)
    size = len(data)
    near, far = (codes[gap:gap + size] for gap in GAPS)
    mixed = codes[:size] * np.uint32(0x9E3779B1) + near * np.uint32(0x85EBCA77) + far * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)


def digest(data: bytes) -> np.ndarray:
    """Length code of a text, then the quartile (0 to 3) of each bucket's count."""
    counts = triplet_counts(data)
    quartiles = np.sort(counts)[[BUCKETS * i // 4 - 1 for i in (1, 2, 3)]]
    length = round(LENGTH_STEPS * np.log2(len(data) + 1))
    return np.concatenate([[length], np.searchsorted(quartiles, counts)]).astype(np.int16)


def packed(own: np.ndarray) -> bytes:
    """A digest in bytes: one for the length, then one for every four buckets."""
    parts = own[1:].reshape(-1, 4) @ [64, 16, 4, 1]
    return bytes([own[0]]) + parts.astype(np.uint8).tobytes()


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """1 for equal digests, down to 0 for those that differ like unrelated texts or more; row by row."""
    length = np.minimum(STEP_DIFFERENCE * np.abs(one[:, 0] - other[:, 0]), MOST_LENGTH_DIFFERENCE)
    quartiles = np.abs(one[:, 1:] - other[:, 1:]).sum(1)
    return np.maximum(0, 1 - (quartiles + length) / (UNRELATED * BUCKETS))


def unpacked(prints: pd.Series) -> np.ndarray:
    """Digests, one in each row, of packed ones."""
    data = np.frombuffer(b"".join(prints), np.uint8).reshape(len(prints), -1)
    quartiles = (data[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3
    return np.concatenate([data[:, :1], quartiles.reshape(len(prints), BUCKETS)], axis=1).astype(np.int16)


@F.pandas_udf(BinaryType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint (65 bytes) of a text given as binary; null for null.

    Equal texts have equal fingerprints. The empty text has one too.
    """
    return pd.Series([None if text is None else packed(digest(text)) for text in texts], dtype=object)


@F.pandas_udf(DoubleType())
def fingerprint_likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """How alike the texts of two fingerprints are, from 0 to 1; null if either is null."""
    known = left.notna() & right.notna()
    result = pd.Series(np.nan, left.index).astype("Float64")
    result[:] = pd.NA
    if known.any():
        result[known] = likeness(unpacked(left[known]), unpacked(right[known]))
    return result

"""A cuckoo filter over 64-bit hashes (Fan, Andersen, Kaminsky and Mitzenmacher, CoNEXT 2014)."""

import math
import random
from collections.abc import Iterator

import numpy as np

from simledger.llm.arrays import mix64

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500
_INITIAL_LOAD_FACTOR = 0.8


class FilterFullError(Exception):
    """Raised when an insert finds no free slot. The filter has lost a key and must be rebuilt."""


class CuckooFilter:
    """A cuckoo filter with four 16-bit fingerprints per bucket, where 0 marks an empty slot.

    It has no false negatives and a false positive rate of about 1 in 10,000.
    """

    def __init__(self, content: bytes):
        self._buckets = (
            np.frombuffer(content, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        n_buckets = 2 ** math.ceil(
            math.log2(max(1, len(keys) / _SLOTS_PER_BUCKET / _INITIAL_LOAD_FACTOR))
        )
        while True:
            cuckoo_filter = cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))
            try:
                cuckoo_filter.insert(keys)
                return cuckoo_filter
            except FilterFullError:
                n_buckets *= 2

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, primary, alternate = self._places(keys)
        slots = np.hstack([self._buckets[primary], self._buckets[alternate]])
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        rng = random.Random(0)
        for fingerprint, primary, bucket in self._each_place(keys):
            if self._replace(primary, 0, fingerprint):
                continue
            for _ in range(_MAX_EVICTIONS):
                if self._replace(bucket, 0, fingerprint):
                    break
                slot = rng.randrange(_SLOTS_PER_BUCKET)
                fingerprint, self._buckets[bucket, slot] = (
                    int(self._buckets[bucket, slot]),
                    fingerprint,
                )
                bucket ^= int(self._jumps(np.array([fingerprint]))[0])
            else:
                raise FilterFullError

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys.

        Deleting a key that was never inserted may remove the fingerprint of a colliding key.
        """
        for fingerprint, primary, alternate in self._each_place(keys):
            if not (
                self._replace(primary, fingerprint, 0)
                or self._replace(alternate, fingerprint, 0)
            ):
                raise KeyError("the filter doesn't hold this key")

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self._buckets[bucket].tolist()
        if old in slots:
            self._buckets[bucket, slots.index(old)] = new
        return old in slots

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's fingerprint and its primary and alternate bucket indices.

        Either index can be derived from the other and the fingerprint.
        """
        hashes = mix64(keys)
        fingerprints = np.maximum(hashes >> 48, 1)
        primary = hashes % len(self._buckets)
        return fingerprints, primary, primary ^ self._jumps(fingerprints)

    def _each_place(self, keys: np.ndarray) -> Iterator[tuple[int, int, int]]:
        return zip(*(column.tolist() for column in self._places(keys)))

    def _jumps(self, fingerprints: np.ndarray) -> np.ndarray:
        return mix64(fingerprints) % len(self._buckets)

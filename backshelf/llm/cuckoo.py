"""A single cuckoo filter shard (Fan et al., 2014), vectorized over arrays of 64-bit key hashes."""

from __future__ import annotations

import numpy as np

from backshelf.llm.words import mix64

SLOTS_PER_BUCKET = 4
MAX_EVICTION_ROUNDS = 500
# Maximum load factor of a new filter, leaving headroom for later insertions.
INITIAL_LOAD = 0.6


class CuckooFilter:
    """A set of 16-bit fingerprints with no false negatives and a false positive rate of about 1 in 10,000."""

    def __init__(self, data: bytes):
        self._buckets = np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter containing the given keys."""
        n_buckets = 1 << int(len(keys) / INITIAL_LOAD / SLOTS_PER_BUCKET).bit_length()
        while not (cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))).add(
            keys
        ):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format accepted by the constructor."""
        return self._buckets.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        bucket, fingerprint = self._locate(keys)
        return self._holds(bucket, fingerprint) | self._holds(
            self._other(bucket, fingerprint), fingerprint
        )

    def add(self, keys: np.ndarray) -> bool:
        """Insert keys, which must not already be present. Return False if the filter overflowed and must be rebuilt."""
        bucket, fingerprint = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_EVICTION_ROUNDS):
            if not len(bucket):
                break
            targets, insert_idx = np.unique(bucket, return_index=True)
            is_free = self._buckets[targets] == 0
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(targets))
            slot = np.where(is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots)
            fingerprint[insert_idx], self._buckets[targets, slot] = (
                self._buckets[targets, slot],
                fingerprint[insert_idx],
            )
            is_pending = fingerprint != 0
            fingerprint = fingerprint[is_pending]
            bucket = self._other(bucket[is_pending], fingerprint)
        return not len(bucket)

    def remove(self, keys: np.ndarray) -> None:
        """Remove previously inserted keys. Colliding fingerprints are stored per key, so other keys are unaffected."""
        bucket, fingerprint = self._locate(keys)
        while len(bucket):
            bucket = np.where(
                self._holds(bucket, fingerprint),
                bucket,
                self._other(bucket, fingerprint),
            )
            if not self._holds(bucket, fingerprint).all():
                raise KeyError("only members can be removed from a cuckoo filter")
            targets, remove_idx = np.unique(bucket, return_index=True)
            self._buckets[
                targets,
                (self._buckets[targets] == fingerprint[remove_idx, None]).argmax(
                    axis=1
                ),
            ] = 0
            bucket = np.delete(bucket, remove_idx)
            fingerprint = np.delete(fingerprint, remove_idx)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's primary bucket and fingerprint. Fingerprint 0 is reserved for empty slots."""
        hashes = mix64(keys.view(np.uint64))
        return hashes % len(self._buckets), np.maximum(hashes >> 48, 1).astype(
            np.uint16
        )

    def _other(self, bucket: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        return (bucket ^ mix64(fingerprint.astype(np.uint64))) % len(self._buckets)

    def _holds(self, bucket: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        return (self._buckets[bucket] == fingerprint[:, None]).any(axis=1)

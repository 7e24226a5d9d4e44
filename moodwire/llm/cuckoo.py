"""Cuckoo filters (Fan et al., 2014): approximate sets that, unlike Bloom filters, allow deletion.

Keys are 128-bit digests. The first 32 bits select the shard, the next 32 the bucket, and the next
32 determine a 16-bit fingerprint (tag), stored in that bucket or its alternate. There are no false
negatives, and the false positive rate is about 1 in 8,000.
"""

import random
from collections.abc import Mapping, Sequence

import numpy as np

_SLOTS_PER_BUCKET = 4
_TAG_DTYPE = np.dtype("<u2")
_MAX_KICKS = 500
_INITIAL_LOAD_FACTOR = 0.75


class CuckooFilter:
    """A single-shard filter with a power-of-two number of four-slot buckets; 0 marks a free slot."""

    def __init__(self, serialized: bytes):
        self.buckets = (
            np.frombuffer(serialized, _TAG_DTYPE).reshape(-1, _SLOTS_PER_BUCKET).copy()
        )
        self._mask = len(self.buckets) - 1

    @classmethod
    def holding(cls, keys: Sequence[bytes]) -> "CuckooFilter":
        """Build a filter from distinct keys, with spare capacity for later inserts."""
        n_buckets = (
            1 << int(len(keys) / _INITIAL_LOAD_FACTOR / _SLOTS_PER_BUCKET).bit_length()
        )
        while not (
            cuckoo_filter := cls(
                bytes(n_buckets * _SLOTS_PER_BUCKET * _TAG_DTYPE.itemsize)
            )
        ).add(keys):
            n_buckets *= 2
        return cuckoo_filter

    def add(self, keys: Sequence[bytes]) -> bool:
        """Insert keys not yet added. Return False if the filter overflowed and must be rebuilt."""
        rng = random.Random(0)
        return all(self._place(bucket, tag, rng) for bucket, tag in self._homes(keys))

    def remove(self, keys: Sequence[bytes]) -> None:
        """Remove previously added keys. Removing any other key could erase a colliding key's tag."""
        for primary, tag in self._homes(keys):
            bucket = (
                primary
                if tag in self.buckets[primary]
                else _get_alternate_bucket(primary, tag, self._mask)
            )
            self.buckets[bucket, self.buckets[bucket].tolist().index(tag)] = 0

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def _homes(self, keys: Sequence[bytes]) -> zip:
        _, hashes, tags = _split_keys(keys)
        return zip((hashes & self._mask).tolist(), tags.tolist())

    def _place(self, bucket: int, tag: int, rng: random.Random) -> bool:
        for _ in range(_MAX_KICKS):
            for candidate in (bucket, _get_alternate_bucket(bucket, tag, self._mask)):
                slots = self.buckets[candidate].tolist()
                if 0 in slots:
                    self.buckets[candidate, slots.index(0)] = tag
                    return True
            slot = rng.randrange(_SLOTS_PER_BUCKET)
            tag, self.buckets[bucket, slot] = int(self.buckets[bucket, slot]), tag
            bucket = _get_alternate_bucket(bucket, tag, self._mask)
        return False


class ShardedCuckooFilter:
    """Per-shard filters concatenated into one array for vectorized batch lookups."""

    def __init__(self, shards: int, serialized: Mapping[int, bytes | None]):
        """Load the filters. Missing shards are empty, and shards mapped to None match any key."""
        empty = bytes(_SLOTS_PER_BUCKET * _TAG_DTYPE.itemsize)
        tables = [serialized.get(shard) or empty for shard in range(shards)]
        sizes = np.array([len(table) // len(empty) for table in tables])
        self._buckets = np.frombuffer(b"".join(tables), _TAG_DTYPE).reshape(
            -1, _SLOTS_PER_BUCKET
        )
        self._starts = np.cumsum(sizes) - sizes
        self._masks = sizes - 1
        self._unknown = np.array(
            [serialized.get(shard, empty) is None for shard in range(shards)]
        )

    def may_contain(self, keys: Sequence[bytes]) -> np.ndarray:
        prefixes, hashes, tags = _split_keys(keys)
        shards = prefixes % len(self._starts)
        masks = self._masks[shards]
        found = self._unknown[shards]
        for bucket in (hashes & masks, _get_alternate_bucket(hashes, tags, masks)):
            found |= (
                self._buckets[self._starts[shards] + bucket] == tags[:, None]
            ).any(axis=1)
        return found


def _split_keys(keys: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = np.frombuffer(b"".join(keys), ">u4").reshape(-1, 4).astype(np.int64)
    return words[:, 0], words[:, 1], words[:, 2] % 0xFFFF + 1


def _get_alternate_bucket(bucket, tag, mask):
    """Return a tag's alternate bucket. The key is not needed, so stored tags can be relocated."""
    return (bucket ^ tag * 0x9E3779B1 >> 8) & mask

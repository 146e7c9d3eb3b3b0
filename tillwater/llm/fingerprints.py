"""Identify hashes that are unique to one task, using fingerprints of about two bytes per hash.

Equal hashes have equal fingerprints, so a hash whose fingerprint is sent by only one task is unique
to that task. The remaining hashes are candidate duplicates and must be compared in full.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tillwater.llm.arrays import sizes_to_offsets, find_run_offsets


def compress_sorted_ints(values: np.ndarray) -> bytes:
    """Delta-encode ascending integers below 2**32 and compress each byte plane separately."""
    planes = np.diff(values, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T
    compressor = zstandard.ZstdCompressor(1).compressobj(planes.size)
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + compressor.flush()


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the integers encoded by ``compress_sorted_ints``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.cumsum(planes.T.copy().view("<u4"), dtype=np.int64)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def find_shared_fingerprints(packed: list[bytes]) -> list[bytes | None]:
    """For each compressed set, return the subset also found in another set, or None if empty."""
    sets = list(map(unpack, packed))
    values = np.concatenate(sets)
    split_offsets = sizes_to_offsets(list(map(len, sets)))[1:-1]
    sorted_values = np.sort(values)
    is_shared = _is_in(
        values, sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    )
    subsets = (
        fingerprints[mask]
        for fingerprints, mask in zip(sets, np.split(is_shared, split_offsets))
    )
    return [compress_sorted_ints(subset) if len(subset) else None for subset in subsets]


class Fingerprinter(NamedTuple):
    """Maps each 64-bit hash to one of ``n_buckets`` buckets and one of ``width`` slots within it."""

    n_buckets: int
    width: int

    def _of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % (self.n_buckets * self.width)

    def by_bucket(self, hashes: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        """Return the ids of non-empty buckets and the compressed set of occupied slots in each."""
        fingerprints = np.sort(self._of(hashes))
        buckets, slots = np.divmod(
            fingerprints[find_run_offsets(fingerprints)[:-1]], self.width
        )
        offsets = find_run_offsets(buckets)
        return buckets[offsets[:-1]], [
            compress_sorted_ints(slots[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]

    def matches(
        self, hashes: np.ndarray, buckets: list[int], packed: list[bytes]
    ) -> np.ndarray:
        """Return a mask of the hashes whose fingerprint is in the given buckets' compressed sets."""
        sets = [
            bucket * self.width + unpack(slots)
            for bucket, slots in zip(buckets, packed)
        ]
        return _is_in(self._of(hashes), np.concatenate([np.empty(0, np.int64), *sets]))

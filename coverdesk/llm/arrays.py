"""Ragged arrays stored as flat values plus offsets, and helpers for vectorized hashing."""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


class Lists(NamedTuple):
    """A ragged array in which list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> Self:
        """Build from an Arrow list array, which must not contain nulls."""
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: np.dtype | type = np.uint8) -> Self:
        """View each string or binary value as a list of `dtype`, without copying the data."""
        array = array.cast(pa.large_binary())
        _, offsets_buffer, data = array.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[array.offset :][
            : len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Serialize each list as a binary value, which Spark transfers far faster than an array."""
        item_bytes = self.values.itemsize * int(np.prod(self.values.shape[1:]))
        byte_offsets = pa.array(self.offsets * item_bytes, pa.int32()).buffers()[1]
        data = pa.py_buffer(
            np.ascontiguousarray(self.values).reshape(-1).view(np.uint8)
        )
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, byte_offsets, data]
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter each list using a boolean mask over the flat values."""
        return Lists(self.values[mask], sizes_to_offsets(mask)[self.offsets])

    def take(self, indices: np.ndarray) -> "Lists":
        """Select the lists at the given indices."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return Lists(self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))

    def distinct(self) -> "Lists":
        """Return a copy with each list sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return Lists(values, self.offsets).where(
            run_start_mask(values) | run_start_mask(self.owners)
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` per list. `weights` must have one element or row per value."""
        totals = np.zeros((len(self.offsets) - 1, *weights.shape[1:]), weights.dtype)
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(weights, self.offsets[:-1][is_nonempty])
        return totals


def split_words(texts: pa.Array) -> tuple[Lists, pa.Array]:
    """Split texts on ASCII whitespace. Return per-text word indices and the word dictionary."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    encoded = pc.dictionary_encode(words)
    word_indices = Lists(encoded.indices.to_numpy(), word_lists.offsets.to_numpy())
    return (
        word_indices.where(pc.binary_length(words).to_numpy() > 0),
        encoded.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string's bytes."""
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))

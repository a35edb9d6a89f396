"""Shared tokenizer utilities: file paths, BPE merge tables and a cache of encoded words."""

import os
from collections.abc import Callable
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverdesk.llm.arrays import Lists

CACHE_BYTES = 12 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: printable bytes map to themselves, others to U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = count(0x100)
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]


class MergeTable:
    """A BPE model's merge `rules` in rank order, as (left, right, merged) token ids."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.rules = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        ).reshape(-1, 3)
        self.no_rank = len(self.rules)
        # A linear-probing hash table with a low load factor, so nearly all lookups take one probe.
        self._pairs = np.append(self.rules[:, 0] << 32 | self.rules[:, 1], -1)
        self._slot_bits = self.no_rank.bit_length() + 4
        self._slots = np.full(
            2**self._slot_bits + len(self._pairs), self.no_rank, np.int32
        )
        for rank, slot in enumerate(self._home(self._pairs[:-1]).tolist()):
            while self._slots[slot] != self.no_rank:
                slot += 1
            self._slots[slot] = rank

    def _home(self, pairs: np.ndarray) -> np.ndarray:
        return (
            pairs.view(np.uint64) * _HASH_MULTIPLIER >> (64 - self._slot_bits)
        ).view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of 64-bit token ids, or `no_rank` if it has none."""
        pairs = left << 32 | right
        slots = self._home(pairs)
        ranks = self._slots[slots]
        collisions = (
            (self._pairs[ranks] != pairs) & (ranks != self.no_rank)
        ).nonzero()[0]
        while len(collisions):
            slots[collisions] += 1
            ranks[collisions] = probed = self._slots[slots[collisions]]
            collisions = collisions[
                (self._pairs[probed] != pairs[collisions]) & (probed != self.no_rank)
            ]
        return ranks


class WordCache:
    """A per-worker cache of token ids by word, limited to `CACHE_BYTES`.

    Frequent words appear early, so a full cache stops growing instead of evicting entries. Caching
    never affects results.
    """

    def __init__(self, encode: Callable[[pa.Array], Lists]) -> None:
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def expand(self, words: Lists, unique_words: pa.Array) -> Lists:
        """Return each text's 32-bit token ids, given its `words` as indices into `unique_words`."""
        unique_words = unique_words.cast(pa.string())
        matches = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        encoded = pa.concat_arrays([self._ids, self._encode(misses).to_binary()])
        if encoded.nbytes + self._words.nbytes + misses.nbytes <= CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), encoded
        token_ids = Lists.from_binary(
            encoded.take(cache_indices[words.values]), np.int32
        )
        return Lists(token_ids.values, token_ids.offsets[words.offsets])

"""Fast encoding for lowercase word-level BPE, producing the same IDs as the tokenizers library.

These tokenizers discard whitespace, so each distinct word only needs to be encoded once.
Latin-script words use vectorized NumPy merges. All other words and tokenizer types fall back to
the library.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from coverdesk.llm.arrays import Lists, sizes_to_offsets, concat_ranges, split_words
from coverdesk.llm.tokenizing import MergeTable, WordCache, bytes_to_unicode

_TEXTS_PER_CALL = 256

# Normalizer and pre-tokenizer settings that identify lowercase word-level BPE in a tokenizer file.
_PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PIECE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Short words that are already NFC-normalized and contain no '<', which starts a special token.
_PLAIN_WORD_PATTERN = r"^[!-;=-~\x{a1}-\x{17f}]{1,64}$"


def _apply_merges_vectorized(pieces: Lists, merges: MergeTable) -> Lists:
    """Apply BPE merges to batches of equal-length pieces, longest first.

    Each piece merges its lowest-ranked pair, then moves to the next batch until no merge applies.
    """
    tokens = pieces.values.copy()
    lengths = pieces.sizes
    max_length = lengths.max(initial=1)
    sizes = lengths.copy()
    piece_ids, symbols = np.empty(0, np.int64), np.empty((0, max_length), np.int64)
    ranks = np.empty((0, max_length), np.int32)
    pair_ranks = merges.ranks(tokens, np.roll(tokens, -1))
    for length in range(max_length, 0, -1):
        new_ids = np.flatnonzero(lengths == length)
        positions = pieces.offsets[new_ids, None] + np.arange(length)
        piece_ids, symbols = np.append(piece_ids, new_ids), np.vstack(
            [symbols, tokens[positions]]
        )
        ranks = np.vstack([ranks, pair_ranks[positions]])
        ranks[:, -1] = merges.no_rank
        best_pair = ranks.argmin(axis=1)
        idx = np.arange(len(piece_ids)) * length + best_pair
        done = ranks.ravel()[idx] == merges.no_rank
        tokens[pieces.offsets[piece_ids[done], None] + np.arange(length)] = symbols[
            done
        ]
        sizes[piece_ids[done]] = length

        piece_ids, idx, symbols, ranks = (
            piece_ids[~done],
            idx[~done],
            symbols.ravel(),
            ranks.ravel(),
        )
        symbols[idx] = merged = merges.rules[ranks[idx], 2]
        ranks[idx - 1] = merges.ranks(symbols[idx - 1], merged)
        ranks[idx] = merges.ranks(merged, symbols.take(idx + 2, mode="clip"))
        keep_mask = np.repeat(~done, length)
        keep_mask[idx + 1] = False
        symbols, ranks = (
            a[keep_mask].reshape(len(piece_ids), length - 1) for a in (symbols, ranks)
        )
    return Lists(
        tokens[concat_ranges(pieces.offsets[:-1], sizes)].astype(np.int32),
        sizes_to_offsets(sizes),
    )


def _encode_with_library(tokenizer: Tokenizer, texts: pa.Array) -> Lists:
    ids = [
        encoding.ids
        for start in range(0, len(texts), _TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL].to_pylist(), add_special_tokens=False
        )
    ]
    return Lists(
        np.fromiter(chain.from_iterable(ids), np.int32),
        sizes_to_offsets([*map(len, ids)]),
    )


def _is_word_bpe(config: dict) -> bool:
    model = config["model"]
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and bool(model.get("end_of_word_suffix"))
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all("<" in token["content"] for token in config["added_tokens"])
    )


class _WordBpe:
    def __init__(self, model: dict, tokenizer: Tokenizer) -> None:
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._library = tokenizer
        self._merges = MergeTable(model)
        self._inner_ids = np.array([vocab[char] for char in bytes_to_unicode()])
        self._final_ids = np.array(
            [vocab[char + suffix] for char in bytes_to_unicode()]
        )
        self._words = WordCache(self._encode_words)

    def _encode_plain(self, words: pa.Array) -> Lists:
        lowered = " ".join(words.to_numpy(zero_copy_only=False)).lower()
        pieces = Lists.from_binary(
            pa.array(regex.findall(_PIECE_PATTERN, lowered), pa.string())
        )
        symbols = self._inner_ids[pieces.values]
        last_idx = pieces.offsets[1:] - 1
        symbols[last_idx] = self._final_ids[pieces.values[last_idx]]
        merged = _apply_merges_vectorized(Lists(symbols, pieces.offsets), self._merges)
        word_offsets = Lists.from_binary(pa.array(lowered.split(), pa.string())).offsets
        return Lists(
            merged.values, merged.offsets[np.searchsorted(pieces.offsets, word_offsets)]
        )

    def _encode_words(self, words: pa.Array) -> Lists:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        fallback_ids = _encode_with_library(self._library, words.filter(~is_plain))
        parts = self._encode_plain(words.filter(is_plain)), fallback_ids
        inverse_indices = np.argsort(
            np.argsort(~is_plain, kind="stable"), kind="stable"
        )
        encoded = pa.concat_arrays([part.to_binary() for part in parts]).take(
            inverse_indices
        )
        return Lists.from_binary(encoded, np.int32)

    def encode(self, texts: pa.Array) -> Lists:
        return self._words.expand(*split_words(texts))


@lru_cache(maxsize=1)
def encoder_for(json_text: str) -> Callable[[pa.Array], Lists]:
    """Return the worker's cached encoder, with special tokens, padding and truncation disabled."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(json_text)
    config = json.loads(json_text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_word_bpe(config):
        return _WordBpe(config["model"], tokenizer).encode
    return lambda texts: _encode_with_library(tokenizer, texts)

"""Byte-level BPE encoding and decoding, with a pair occurrence index.

A conventional encoder processes one word at a time. This one stores the distinct words of thousands
of texts in a single linked list, indexes the positions of every mergeable pair, and applies each
merge rank to all its positions at once. A merge only adds its two new adjacent pairs to the index.
The token ids match those of the tokenizers library.
"""

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.llm.arrays import Lists, run_start_mask
from coverdesk.llm.byte_pieces import PreTokenizer
from coverdesk.llm.tasks import make_arrow_udf, blocks, to_valid_utf8
from coverdesk.llm.tokenizing import MergeTable, WordCache, bytes_to_unicode

# Bytes of text whose distinct pieces are merged together, to amortize the fixed cost per rank.
STRETCH_BYTES = 40 << 20
# Approximate bytes of distinct pieces per pair index.
INDEX_BYTES = 3 << 20
# Block size for per-byte and per-token operations, chosen to fit in the CPU cache.
BLOCK_BYTES = 256 << 10

_NO_SYMBOL = 2**31 - 1
_PAIRS_PER_STEP = 1 << 16


class PairIndex:
    """Pieces stored as linked lists of symbols, with mergeable pair positions indexed by rank.

    Uses lazy deletion: positions invalidated by a merge stay in the index and are skipped when
    their rank is processed.
    """

    def __init__(self, pieces: Lists, merges: MergeTable) -> None:
        self._merges = merges
        self._rank_type = np.min_scalar_type(merges.no_rank)
        self._fences = pieces.offsets + np.arange(len(pieces.offsets))
        self._symbols = np.insert(
            pieces.values.astype(np.int64), pieces.offsets, _NO_SYMBOL
        )
        positions = np.arange(len(self._symbols))
        self._before = positions - 1
        self._after = positions + 1
        self._occurrences: dict[int, bytearray] = {}
        self._active_ranks: list[int] = []
        for start in range(0, len(positions) - 1, _PAIRS_PER_STEP):
            self._enter(positions[:-1][start : start + _PAIRS_PER_STEP])

    def _enter(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs starting at `positions` by rank."""
        symbols = self._symbols
        occurrences = self._occurrences
        ranks = self._merges.ranks(symbols[positions], symbols[self._after[positions]])
        # NumPy's stable sort uses radix sort for 16-bit integers.
        order = ranks.astype(self._rank_type).argsort(kind="stable")
        order = order[: np.count_nonzero(ranks != self._merges.no_rank)]
        ranks = ranks[order]
        packed = positions[order].tobytes()
        starts = run_start_mask(ranks).nonzero()[0]
        byte_ranges = pairwise([*(starts * positions.itemsize).tolist(), len(packed)])
        for rank, (start, end) in zip(ranks[starts].tolist(), byte_ranges):
            if rank in occurrences:
                occurrences[rank] += packed[start:end]
            else:
                occurrences[rank] = bytearray(packed[start:end])
                heappush(self._active_ranks, rank)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs like 'aaaaa', keeping every other pair from the left."""
        positions = np.sort(positions)
        indices = np.arange(len(positions))
        overlaps_previous = self._before[positions] == np.roll(positions, 1)
        run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return positions[(indices - run_start) % 2 == 0]

    def _apply(self, rank: int) -> None:
        symbols = self._symbols
        before = self._before
        after = self._after
        left, right, merged = self._merges.rules[rank].tolist()
        positions = np.frombuffer(self._occurrences.pop(rank), np.int64)
        positions = positions[
            (symbols[positions] == left) & (symbols[after[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(positions)
        right_positions = after[positions]
        symbols[right_positions] = -1
        preceding = before[positions]
        # For adjacent merges, only the first indexes the pair between them, to avoid a duplicate.
        preceding = preceding[symbols[preceding] >= 0]
        following = after[right_positions]
        symbols[positions], after[positions], before[following] = (
            merged,
            following,
            positions,
        )
        self._enter(np.concatenate([preceding, positions]))

    def merge_all(self) -> Lists:
        """Apply the merges in ascending rank order and return each piece's tokens."""
        while self._active_ranks:
            self._apply(heappop(self._active_ranks))
        is_token = (self._symbols >= 0) & (self._symbols != _NO_SYMBOL)
        return Lists(self._symbols.astype(np.int32), self._fences).where(is_token)


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in definition["added_tokens"]
        ),
    ]
    settings = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if settings != ("BPE", "ByteLevel", True) or any(unsupported_options):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, affix or dropout"
        )


class ByteBpe:
    """A byte-level BPE tokenizer loaded from the tokenizers library's JSON format."""

    def __init__(self, json_text: str) -> None:
        definition = json.loads(json_text)
        ids = definition["model"]["vocab"]
        characters = bytes_to_unicode()
        self._merges = MergeTable(definition["model"])
        self._byte_ids = np.array(
            [ids[character] for character in characters], np.int32
        )
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._splitter = PreTokenizer(self._special)
        self._words = WordCache(self._merge_pieces)

        byte_map = {character: byte for byte, character in enumerate(characters)}
        decoder = {
            n: bytes(map(byte_map.get, t))
            for t, n in ids.items()
            if t not in self._special
        }
        decoder |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._spellings = pa.array(
            [decoder.get(n, b"") for n in range(max(decoder) + 2)]
        )

    def _merge_pieces(self, pieces: pa.Array) -> Lists:
        piece_bytes = Lists.from_binary(pieces)
        symbols = Lists(self._byte_ids[piece_bytes.values], piece_bytes.offsets)
        is_special = pc.is_in(pieces, pa.array(self._special, pa.string()))
        if is_special.true_count:
            keep_mask = np.ones(len(piece_bytes.values), bool)
            for index in pc.indices_nonzero(is_special).to_pylist():
                start, end = piece_bytes.offsets[index : index + 2]
                symbols.values[start] = self._special[pieces[index].as_py()]
                keep_mask[start + 1 : end] = False
            symbols = symbols.where(keep_mask)
        return PairIndex(symbols, self._merges).merge_all()

    def _split(self, texts: pa.Array) -> tuple[Lists, pa.Array]:
        """Pre-tokenize texts. Return per-text piece indices and the piece dictionary."""
        raw, splits = Lists.from_binary(texts), []
        for block in blocks(texts, BLOCK_BYTES):
            starts = self._splitter.starts(Lists.from_binary(texts[block]))
            splits.append((starts + raw.offsets[block.start]).astype(np.int32))
        offsets = raw.offsets.astype(np.int32)
        splits = np.concatenate([*splits, offsets[-1:]])
        pieces = pc.dictionary_encode(
            Lists(raw.values, splits).to_binary().view(pa.string())
        )
        return (
            Lists(pieces.indices.to_numpy(), np.searchsorted(splits, offsets)),
            pieces.dictionary,
        )

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Encode distinct pieces, packing each piece's token ids into one binary value."""
        batch_ids = Lists.from_binary(pieces).offsets[:-1] // INDEX_BYTES
        packed = [pa.array([], pa.binary())]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(batch_ids)), len(pieces)]
        ):
            singletons = Lists(np.arange(end - start), np.arange(end - start + 1))
            packed.append(self._words.expand(singletons, pieces[start:end]).to_binary())
        return pa.concat_arrays(packed)

    def _encode_together(self, texts: pa.Array, parts: list[slice]) -> Iterator[Lists]:
        """Yield token ids for each slice in `parts`, encoding each distinct piece only once."""
        indices, pieces = self._split(texts)
        packed = self._packed_ids(pieces)
        for part in parts:
            offsets = indices.offsets[part.start : part.stop + 1]
            ids = Lists.from_binary(
                packed.take(indices.values[offsets[0] : offsets[-1]]), np.int32
            )
            yield Lists(ids.values, ids.offsets[offsets - offsets[0]])

    def encode(self, texts: pa.Array) -> Lists:
        """Encode all texts to token ids in a single batch."""
        return next(self._encode_together(texts, [slice(0, len(texts))]))

    def encode_blocks(self, texts: pa.Array) -> Iterator[Lists]:
        """Yield token ids block by block, using bounded memory for any number of texts."""
        for batch in blocks(texts, STRETCH_BYTES):
            yield from self._encode_together(
                texts[batch], blocks(texts[batch], BLOCK_BYTES)
            )

    def decode(self, ids: Lists) -> pa.Array:
        """Decode token ids to text, skipping unknown ids. Invalid UTF-8 becomes U+FFFD."""
        indices = np.minimum(ids.values.view(np.uint32), len(self._spellings) - 1)
        tokens = Lists.from_binary(self._spellings.take(indices))
        joined = Lists(tokens.values, tokens.offsets[ids.offsets]).to_binary()
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


@lru_cache(maxsize=1)
def _load_vocabulary(json_text: str) -> ByteBpe:
    """Load and cache the tokenizer per worker, so later tasks reuse it and its word cache."""
    return ByteBpe(json_text)


def _broadcast_definition(df: DataFrame, tokenizer_file: str) -> Broadcast[str]:
    json_text = Path(tokenizer_file).read_text(encoding="utf-8")
    _check_supported(json.loads(json_text))
    return df.sparkSession.sparkContext.broadcast(json_text)


def with_token_ids(
    docs: DataFrame, tokenizer_file: str, name: str = "ids"
) -> DataFrame:
    """Add the token ids of the full `text`, without a shuffle. Only the driver needs the file.

    Null or empty text yields no ids, and special token strings map to their ids. All rows are kept,
    including duplicates, regardless of document id. An existing `name` column is replaced.
    """
    definition = _broadcast_definition(docs, tokenizer_file)

    def encode(texts: pa.Array) -> Iterator[pa.Array]:
        return (
            ids.to_arrow()
            for ids in _load_vocabulary(definition.value).encode_blocks(texts)
        )

    encode_udf = make_arrow_udf(docs.sparkSession, encode, "array<int>")
    return docs.withColumn(name, encode_udf(to_valid_utf8("text")))


def with_decoded_text(
    df: DataFrame, tokenizer_file: str, ids: str = "ids", name: str = "decoded"
) -> DataFrame:
    """Add or replace column `name` with the text decoded from `ids`, including special tokens.

    Skips null and unknown ids and treats a null array as empty. Truncated characters become U+FFFD.
    """
    definition = _broadcast_definition(df, tokenizer_file)

    def decode(id_lists: pa.Array) -> list[pa.Array]:
        return [_load_vocabulary(definition.value).decode(Lists.from_arrow(id_lists))]

    non_null_ids = F.coalesce(F.array_compact(F.col(ids).cast("array<int>")), F.array())
    return df.withColumn(
        name, make_arrow_udf(df.sparkSession, decode, "string")(non_null_ids)
    )


def with_round_trip(
    docs: DataFrame, tokenizer_file: str, name: str = "tokens"
) -> DataFrame:
    """Add a struct of the token `ids` and their `decoded` text, for validating a vocabulary.

    Equivalent to `with_token_ids` followed by `with_decoded_text`, but uses a single Python UDF.
    """
    definition = _broadcast_definition(docs, tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> Iterator[pa.Array]:
        tokenizer = _load_vocabulary(definition.value)
        for ids in tokenizer.encode_blocks(texts):
            fields = {"ids": ids.to_arrow(), "decoded": tokenizer.decode(ids)}
            yield pa.record_batch(fields).to_struct_array()

    result_type = "struct<ids: array<int>, decoded: string>"
    round_trip_udf = make_arrow_udf(docs.sparkSession, encode_and_decode, result_type)
    return docs.withColumn(name, round_trip_udf(to_valid_utf8("text")))

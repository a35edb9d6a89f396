r"""Byte-level pre-tokenization: split texts into pieces whose boundaries no token can cross.

The pieces are the special tokens and, between them, the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Boundaries are determined by the surrounding character classes, so the search is vectorized.
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from coverdesk.llm.arrays import Lists

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _WHITE = range(5)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LIBRARY_SPLITTER = ByteLevel(add_prefix_space=False)


def _classify_code_point(code_point: int) -> int:
    """Classify a code point via the tokenizers library, since classes vary by Unicode version."""
    for char_class, example in ((_LETTER, "a"), (_OTHER, "!"), (_NUMBER, "0")):
        if len(_LIBRARY_SPLITTER.pre_tokenize_str(example + chr(code_point))) == 1:
            return char_class
    return _WHITE


def _split_whitespace(
    data: np.ndarray, run_ends: np.ndarray, is_split: np.ndarray
) -> None:
    """Split off the last character of each whitespace run; an ASCII space joins the next piece."""
    last = run_ends - 1
    is_split[run_ends] = data[last] != ord(" ")
    while (is_continuation_byte := data[last] >> 6 == 0b10).any():
        last -= is_continuation_byte
    is_split[last] = True


def _split_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_split: np.ndarray
) -> None:
    """Make each contraction suffix its own piece, provided its apostrophe starts a piece."""
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[is_split[apostrophes]]
    for suffix in _CONTRACTIONS:
        ends = apostrophes + 1
        for letter in suffix:
            ends = ends[~is_boundary[ends]]
            ends = ends[data[ends] == letter] + 1
        is_split[ends - len(suffix)], is_split[ends] = False, True


class PreTokenizer:
    """Splits valid UTF-8 texts into pieces, keeping the vocabulary's special tokens intact."""

    def __init__(self, special_tokens: Iterable[str]) -> None:
        token_bytes = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._special = re.compile(b"|".join(map(re.escape, token_bytes)) or rb"\A(?!)")
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._ascii_kinds = bytes(map(_classify_code_point, range(128))) + bytes(128)

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""
        classes = np.frombuffer(bytearray(data).translate(self._ascii_kinds), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        codes = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        unclassified = np.unique(codes[self._kinds[codes] == _UNKNOWN])
        self._kinds[unclassified] = [*map(_classify_code_point, unclassified.tolist())]
        classes[non_ascii] = np.repeat(
            self._kinds[codes], 2 + (codes > 0x7FF) + (codes > 0xFFFF)
        )
        return classes

    def _special_spans(self, texts: Lists) -> list[tuple[int, int]]:
        data = texts.values.data
        bounds = pairwise(texts.offsets.tolist())
        if not self._special.search(data):
            return []
        return [
            match.span()
            for span in bounds
            for match in self._special.finditer(data, *span)
        ]

    def starts(self, texts: Lists) -> np.ndarray:
        """Return the starting byte offset of each piece, in ascending order."""
        data = texts.values
        special_spans = self._special_spans(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.offsets] = is_boundary[np.array(special_spans, np.int64)] = (
            True
        )
        classes = self._byte_kinds(data)
        is_split = is_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]
        is_whitespace_end = (
            (classes[:-1] == _WHITE) & is_split[1:-1] & ~is_boundary[1:-1]
        )
        _split_whitespace(data, np.flatnonzero(is_whitespace_end) + 1, is_split)
        _split_contractions(data, is_boundary, is_split)
        for start, end in special_spans:
            is_split[start + 1 : end] = False
        return np.flatnonzero(is_split[:-1])

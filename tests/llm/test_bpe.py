"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coverdesk.llm import bpe, queries, tokenizing
from coverdesk.llm.corpus import read_corpus_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_PATH = tokenizing.tokenizer_path(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
TOKENIZER_JSON = Path(TOKENIZER_PATH).read_text(encoding="utf-8")
VOCABULARY = bpe.ByteBpe(TOKENIZER_JSON)
UNCACHED = bpe.ByteBpe(TOKENIZER_JSON)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u200b\ufeff\u180e",
    *"a e 0 - = . ' 's 'll 'S é e\u0301 ß 你 🙂 < <| the ing <|endoftext|>".split(),
]


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1)
)
def test_token_ids_match_reference_and_round_trip(texts):
    ids = VOCABULARY.encode(pa.array(texts))
    assert ids.to_arrow().to_pylist() == [library_ids(text) for text in texts]
    assert VOCABULARY.decode(ids).to_pylist() == texts


def test_unicode_tokenization_matches_reference():
    characters = [chr(n) for n in range(0x34000) if not 0xD800 <= n < 0xE000]
    texts = [
        "".join(f" {character}'s" for character in characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    ids = VOCABULARY.encode(pa.array(texts)).to_arrow().to_pylist()
    assert [
        text for text, token_ids in zip(texts, ids) if token_ids != library_ids(text)
    ] == []


def test_repeated_symbols_merge_left_to_right():
    texts = [
        symbol * count
        for symbol in ("a", "-", "0", " ", "\n", "ab")
        for count in range(70)
    ]
    texts.append("=" * 100_001)
    assert VOCABULARY.encode(pa.array(texts)).to_arrow().to_pylist() == [
        *map(library_ids, texts)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=3).map("".join), min_size=1)
)
@example(["a\n", " ", "b"])
def test_adjacent_texts_are_encoded_independently(texts):
    with patch.object(tokenizing, "CACHE_BYTES", -1):
        ids = UNCACHED.encode(pa.array(texts))
    assert ids.to_arrow().to_pylist() == [library_ids(text) for text in texts]


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 9000)
    tokenizer = bpe.ByteBpe(TOKENIZER_JSON)
    for text in (generate_text(seed, 50, 200) for seed in range(5)):
        assert tokenizer.encode(pa.array([text])).values.tolist() == library_ids(text)


def test_edge_case_rows_round_trip(spark):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 200_000))]
    encoded_df = bpe.with_token_ids(
        with_conflicting_columns(make_documents_df(spark, rows)), TOKENIZER_PATH
    )
    actual = bpe.with_decoded_text(encoded_df, TOKENIZER_PATH).collect()
    assert [(row.doc_id, row.ids, row.decoded) for row in actual] == [
        (doc_id, library_ids(text), text or "") for doc_id, text in rows
    ]
    assert (
        bpe.with_round_trip(make_documents_df(spark, []), TOKENIZER_PATH).collect()
        == []
    )


def test_decoding_arbitrary_ids_matches_reference(spark):
    id_lists = [[50256, 64], library_ids("🙂")[:1], [64, 99_999, 65], []]
    invalid_id_lists = [None, [64, None, -1]]
    df = spark.createDataFrame(
        [[ids] for ids in id_lists + invalid_id_lists], "ids array<int>"
    )
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "a"]
    assert [
        row.decoded for row in bpe.with_decoded_text(df, TOKENIZER_PATH).collect()
    ] == expected


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.with_token_ids(
            make_documents_df(spark, []),
            tokenizing.tokenizer_path(queries.WORD_TOKENIZER),
        )


def test_sample_corpus_digests_match_reference(spark, sample_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = {
        (
            row.doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(row.text),
        )
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
        for ids in [library_ids(row.text)]
    }
    assert set(queries.bpe_round_trip(spark, sample_dir).collect()) == expected


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("'strevmld \n\xa0.1é", max_size=12), min_size=1))
@example(
    [
        "it'",
        "s",
        "we'r",
        "e",
        "<|endof",
        "text|>",
        "a  <|endoftext|>'s",
        "'<|endoftext|> ",
    ]
)
def test_contractions_and_special_tokens_do_not_cross_text_boundaries(texts):
    assert VOCABULARY.encode(pa.array(texts)).to_arrow().to_pylist() == [
        *map(library_ids, texts)
    ]


def test_cached_word_merges_are_reused_regardless_of_following_text():
    tokenizer = bpe.ByteBpe(TOKENIZER_JSON)
    tokenizer.encode(pa.array([" one, two.\nthree"]))
    with patch.object(bpe, "PairIndex", wraps=bpe.PairIndex) as index_spy:
        ids = tokenizer.encode(pa.array([" two, one.\nthree"]))
    assert ids.values.tolist() == library_ids(" two, one.\nthree")
    assert sum(len(call.args[0].values) for call in index_spy.call_args_list) == 0


def test_blocks_share_one_pair_index(monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 500)
    with patch.object(bpe, "PairIndex", wraps=bpe.PairIndex) as index_spy:
        blocks = list(
            VOCABULARY.encode_blocks(
                pa.array([generate_text(n, 100) for n in range(20)])
            )
        )
    assert len(blocks) == 20 and index_spy.call_count == 1


def test_block_and_index_sizes_do_not_affect_encoding(monkeypatch):
    sizes = {
        "STRETCH_BYTES": 3000,
        "INDEX_BYTES": 200,
        "BLOCK_BYTES": 500,
        "_PAIRS_PER_STEP": 7,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(bpe, name, size)
    texts = [
        "",
        *(generate_text(seed, 10 * seed) for seed in range(15)),
        "a" * 4001,
        *[""] * 30,
    ]
    blocks = bpe.ByteBpe(TOKENIZER_JSON).encode_blocks(pa.array(texts))
    actual = [ids for block in blocks for ids in block.to_arrow().to_pylist()]
    assert actual == [*map(library_ids, texts)]

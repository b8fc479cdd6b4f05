import hashlib
import os
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    sort_rows,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import read_table_rows
from tillwise.llm import bpe, queries
from tillwise.sources.tables import create_literal_df

TEXT_FRAGMENTS = [
    *"aeo0.!- \n\t\r\x1c\x85\xa0é日😀",
    "  ",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
    "<|endoftext",
    "0000",
    "....",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY_FILE)
    )


def get_reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=30
    )
)
def test_token_ids_match_reference_tokenizer(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == get_reference_token_ids(library, texts)
    assert vocabulary.decode(ids).to_pylist() == texts


def test_repeated_symbols_merge_left_to_right(vocabulary, library):
    texts = [
        symbol * n
        for symbol in ("a", "-", "0", "ab", " ", "\n")
        for n in (*range(1, 40), 5001)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == get_reference_token_ids(
        library, texts
    )


def test_character_classes_match_reference_tokenizer(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    comparisons = zip(
        code_points,
        vocabulary.encode(pa.array(texts)).to_pylist(),
        get_reference_token_ids(library, texts),
    )
    assert [
        hex(code_point)
        for code_point, actual, expected in comparisons
        if actual != expected
    ][:10] == []


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, vocabulary, library):
    id_lists = [[], [127], [64, 447, 64], [50256, 99_999, 64], [172, 253, 246]]
    encoded_df = create_literal_df(
        spark,
        [(ids,) for ids in [*id_lists, None, [None, -1, 64]]],
        "token_ids array<int>",
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "a",
    ]
    assert [
        row.decoded for row in bpe.decode(encoded_df, vocabulary).collect()
    ] == expected


def test_handles_edge_case_rows(spark, vocabulary, library):
    result = bpe.decode(
        bpe.encode(
            with_conflicting_columns(documents(spark, make_edge_case_rows())),
            vocabulary,
        ),
        vocabulary,
    )
    assert_conflicting_columns_preserved(result)
    texts = [text or "" for _, text in make_edge_case_rows()]
    assert sort_rows(result.select("decoded", "token_ids").collect()) == sort_rows(
        zip(texts, get_reference_token_ids(library, texts))
    )


def test_handles_empty_input(spark, vocabulary):
    assert bpe.round_trip(documents(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_report_matches_reference_tokenizer(spark, library, small_data):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts, *_ = zip(*read_table_rows(small_data, "documents"))
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(doc_ids, get_reference_token_ids(library, list(texts)))
    ]
    assert sort_rows(
        queries.tokenization_report(spark, small_data).collect()
    ) == sort_rows(expected)

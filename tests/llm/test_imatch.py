import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillwise.llm.imatch import add_fingerprints, fit_lexicon, fingerprint_similarity
from tillwise.sources.tables import create_literal_df


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [generate_text(rng, rng.choice([60, 300, 1000])) for _ in range(200)]


@pytest.fixture(scope="module")
def lexicon(spark, texts):
    return fit_lexicon(documents(spark, enumerate(texts)))


def compute_similarities(spark, lexicon, pairs):
    pairs_df = create_literal_df(spark, list(pairs), "first string, second string")
    fingerprinted_df = add_fingerprints(
        pairs_df, lexicon, {"a": "first", "b": "second"}
    )
    return np.array(
        [
            row[0]
            for row in fingerprinted_df.select(
                fingerprint_similarity(col("a"), col("b"))
            ).collect()
        ]
    )


def test_first_signature_hashes_sorted_terms_in_idf_range(spark, texts, lexicon):
    doc_frequencies = Counter(term for text in texts for term in set(text.split()))
    expected_terms = {
        term
        for term, n in doc_frequencies.items()
        if n >= 2 and math.log(len(texts) / n) >= math.log(20)
    }
    assert lexicon.terms.count() == len(expected_terms)
    for row in add_fingerprints(
        documents(spark, enumerate(texts[:20])), lexicon
    ).collect():
        digests = [
            xxhash.xxh3_64_digest(term)
            for term in expected_terms & set(row.text.split())
        ]
        digests.sort(key=lambda digest: int.from_bytes(digest, "little", signed=True))
        assert row.fingerprint.startswith(xxhash.xxh32_hexdigest(b"".join(digests)))


def test_fingerprint_ignores_word_order_case_and_terms_outside_idf_range(
    spark, texts, lexicon
):
    variant_text = (
        "”, “".join(reversed(texts[0].upper().split())) + " the of neverseenbefore"
    )
    fingerprinted_df = add_fingerprints(
        documents(spark, enumerate([texts[0], variant_text])), lexicon
    )
    assert fingerprinted_df.select("fingerprint").distinct().count() == 1


def test_similarity_decreases_with_edit_size(spark, texts, lexicon):
    def generate_edited_pairs(fraction):
        for text, other in zip(texts, texts[1:]):
            n_replaced = int(len(text) * fraction)
            yield text, text[: len(text) - n_replaced] + other[:n_replaced]

    no_edit, small_edit, large_edit, full_edit = (
        compute_similarities(spark, lexicon, generate_edited_pairs(fraction))
        for fraction in (0, 0.03, 1 / 3, 1)
    )
    assert (
        no_edit.min()
        == 1
        > small_edit.mean()
        > 0.8
        > large_edit.mean()
        > 0.25
        > 0.03
        > full_edit.mean()
    )
    assert np.mean(large_edit > full_edit) > 0.95


def test_joined_and_broadcast_lexicons_produce_same_fingerprints(
    spark, texts, lexicon, as_at_scale
):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts[:30], 100), *make_edge_case_rows()])
    )
    joined_lexicon = replace(
        lexicon, settings=replace(lexicon.settings, max_broadcast_terms=10)
    )
    assert sort_rows(add_fingerprints(docs, joined_lexicon).collect()) == sort_rows(
        add_fingerprints(docs, lexicon).collect()
    )


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    result = add_fingerprints(docs, fit_lexicon(docs))
    assert_conflicting_columns_preserved(result)
    fingerprints = {
        ((row.text or "").strip(), row.fingerprint) for row in result.collect()
    }
    assert (
        len(fingerprints)
        == len(dict(fingerprints))
        == len(set(dict(fingerprints).values()))
    )
    assert set(dict(fingerprints)[""]) == {"0"}


def test_similarity_of_texts_without_lexicon_terms(spark, lexicon):
    assert compute_similarities(
        spark, lexicon, [(None, ""), ("", "word"), ("word", "other")]
    ).tolist() == [1, 0, 0]


def test_handles_empty_input(spark):
    assert (
        add_fingerprints(
            documents(spark, []), fit_lexicon(documents(spark, []))
        ).collect()
        == []
    )

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table_rows
from tillwise.llm import queries
from tillwise.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_words


def split_into_words(text):
    return tuple(re.findall("[^ \t-\r]+", text or ""))


def brute_force_dedup(rows, window):
    tokenized_texts = [split_into_words(text) for _, text in rows]
    ngram_counts = Counter(
        words[start : start + window]
        for words in tokenized_texts
        for start in range(len(words) - window + 1)
    )
    for (doc_id, _), words in zip(rows, tokenized_texts):
        duplicate_starts = [
            start
            for start in range(len(words) - window + 1)
            if ngram_counts[words[start : start + window]] > 1
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_indices), tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def collect_results(df):
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_into_words(row.text))
        for row in df.collect()
    )


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_covers_include_every_residue(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_full_window_matches_at_any_offset_and_keeps_shorter_matches(
    spark, as_at_scale
):
    rows = []
    for first_offset in range(21):
        for second_offset in range(21):
            for length in (34, 35):
                passage = [
                    f"{first_offset}.{second_offset}.{length}.{i}"
                    for i in range(length)
                ]
                for offset in (first_offset, second_offset):
                    rows.append(
                        (len(rows), " ".join([f"own{len(rows)}"] * offset + passage))
                    )
    result = collect_results(remove_repeated_words(documents(spark, rows)))
    assert result == sort_rows(brute_force_dedup(rows, 35))
    assert Counter(row[2] for row in result) == {0: 882, 35: 882}


@pytest.mark.parametrize("window", [1, 6, 12])
def test_two_word_vocabulary_matches_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices(["a ", "a\n\n", "A\t"], k=rng.randint(0, 40))))
        for doc_id in range(30)
    ]
    assert collect_results(
        remove_repeated_words(documents(spark, rows), window)
    ) == sort_rows(brute_force_dedup(rows, window))


def test_preserves_whitespace_in_remaining_text(spark):
    passage = generate_text(random.Random(1), 40)
    docs = documents(
        spark, [(1, f" Title\n\n{passage}\nEnd\t."), (2, passage.replace(" ", "\n"))]
    )
    result = (
        remove_repeated_words(docs)
        .orderBy("doc_id")
        .select("text", "removed_spans")
        .collect()
    )
    assert result == [(" Title\n\nEnd\t.", [(1, 41)]), ("", [(0, 40)])]


def test_handles_edge_case_rows(spark):
    result = remove_repeated_words(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert collect_results(result) == sort_rows(
        brute_force_dedup(make_edge_case_rows(), 35)
    )
    assert_conflicting_columns_preserved(result)
    assert result.filter("text is null").count() == 2


def test_handles_empty_input(spark):
    assert collect_results(remove_repeated_words(documents(spark, []))) == []


def test_report_matches_brute_force(spark, small_data):
    expected = [
        (*leading_fields, hashlib.sha256(" ".join(kept_words).encode()).hexdigest())
        for *leading_fields, kept_words in brute_force_dedup(
            [row[:2] for row in read_table_rows(small_data, "documents")], 35
        )
    ]
    assert sort_rows(
        queries.repeated_words_report(spark, small_data).collect()
    ) == sort_rows(expected)

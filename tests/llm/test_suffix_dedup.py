import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table_rows
from tillwise.llm import queries, string_runs
from tillwise.llm.suffix_dedup import SortLimits, remove_repeated_bytes


def brute_force_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                removal_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), sum(
            is_removed for is_removed, _ in groupby(removal_mask)
        ), kept_bytes


def run_dedup(docs, *args):
    rows = remove_repeated_bytes(docs, *args).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, len(row.removed_spans), bytes(row.kept_bytes))
        for row in rows
    )


def make_sorted_run(strings):
    return string_runs.build_sorted_run(dict.fromkeys(strings, (-5, 7)))


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text("ab", max_size=40).map(str.encode), min_size=1), max_size=7
    )
)
def test_merging_front_coded_runs_yields_sorted_strings_with_lcp_lengths(runs):
    merged = list(
        string_runs.merge_runs(
            [
                string_runs.decode_front_coded(
                    string_runs.encode_front_coded(make_sorted_run(r))
                )
                for r in runs
            ]
        )
    )
    strings = sorted(string for run in runs for string in set(run))
    assert merged == [
        (len(os.path.commonprefix([a, b])), b, -5, 7)
        for a, b in zip([b"", *strings], strings)
    ]


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    rng = random.Random(1)
    runs = [
        make_sorted_run(b"x" * 300 + rng.randbytes(4) for _ in range(200))
        for _ in range(8)
    ]
    original_common_prefix = string_runs.common_prefix
    matched_lengths = []

    def spy_common_prefix(a, b, known_length):
        matched_lengths.append(
            original_common_prefix(a, b, known_length) - known_length
        )
        return known_length + matched_lengths[-1]

    monkeypatch.setattr(string_runs, "common_prefix", spy_common_prefix)
    merged = list(string_runs.merge_runs(list(map(iter, runs))))
    assert sum(matched_lengths) == sum(entry[0] for entry in merged) - sum(
        entry[0] for run in runs for entry in run
    )


@pytest.mark.parametrize("length", [3, 14, 60])
def test_two_letter_alphabet_matches_brute_force(spark, length):
    rng = random.Random(length)
    blocks = ["".join(rng.choices("aé", k=rng.randint(1, length))) for _ in range(12)]
    rows = [
        (doc_id, "".join(rng.choices(blocks, k=rng.randint(0, 9))))
        for doc_id in range(40)
    ] + [(40, "a" * 200)]
    assert run_dedup(documents(spark, rows), length) == sort_rows(
        brute_force_dedup(rows, length)
    )


def test_removes_only_matches_reaching_min_length(spark):
    rng = random.Random(2)
    short_passage = generate_text(rng, 200)[:399]
    full_passage = generate_text(rng, 200)[:400]
    rows = list(
        enumerate(
            [
                f"1{short_passage}2",
                f"3{short_passage}4",
                f"5{full_passage}6",
                f"7{full_passage}8",
                full_passage[:200],
                full_passage[200:],
            ]
        )
    )
    texts = {
        row.doc_id: row.text
        for row in remove_repeated_bytes(documents(spark, rows)).collect()
    }
    assert texts == {**dict(rows), 2: "56", 3: "78"}


def test_multi_pass_merge_of_skewed_input_matches_brute_force(spark, as_at_scale):
    rng = random.Random(3)
    hot_passage = generate_text(rng, 40)[:70]
    affixes = [generate_text(rng, 9)[: rng.randint(5, 40)] for _ in range(40)]
    rows = [
        (
            doc_id,
            generate_text(rng, 5)
            + rng.choice(affixes)
            + hot_passage
            + rng.choice(affixes)
            + generate_text(rng, 5),
        )
        for doc_id in range(300)
    ]
    limits = SortLimits(run_bytes=20_000, fan_out=3, group_size=20)
    assert run_dedup(documents(spark, rows), 100, limits) == sort_rows(
        brute_force_dedup(rows, 100)
    )


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert run_dedup(docs) == sort_rows(brute_force_dedup(make_edge_case_rows(), 400))
    result = remove_repeated_bytes(docs)
    assert_conflicting_columns_preserved(result)
    assert result.filter("text is null").count() == 2


def test_drops_multibyte_characters_split_by_removed_span(spark):
    docs = documents(spark, [(1, "xabcdé"), (2, "yabcdè")])
    result = remove_repeated_bytes(docs, 5).select("text", "kept_bytes")
    assert sort_rows(result.collect()) == [("x", b"x\xa9"), ("y", b"y\xa8")]


def test_handles_empty_input(spark):
    assert run_dedup(documents(spark, [])) == []


def test_report_matches_brute_force(spark, small_data):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, kept_bytes in brute_force_dedup(
            [row[:2] for row in read_table_rows(small_data, "documents")], 400
        )
    ]
    assert sort_rows(
        queries.repeated_bytes_report(spark, small_data).collect()
    ) == sort_rows(expected)

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    SYLLABLES,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillwise.scratch import materialize
from tillwise.sources.tables import create_literal_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run_pipeline_stages(spark, docs):
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs.columns
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.columns == input_columns or name == corpus_pipeline.STAGES[-1][0]
        outputs.append(docs.collect())
    return outputs


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(1)
    languages = {doc_id: sorted(SYLLABLES)[doc_id % 3] for doc_id in range(90)}
    texts = {
        doc_id: generate_text(rng, 200, language)
        for doc_id, language in languages.items()
    }
    passage = generate_text(rng, 100)
    input_texts = {
        **texts,
        3: texts[0].upper(),
        6: f"{texts[6]}[{passage}]",
        9: f"{texts[9]}({passage})",
        12: "12 345",
    }
    rows = [
        (doc_id, text, languages[doc_id], f"source{doc_id % 4}", len(text))
        for doc_id, text in input_texts.items()
    ]
    language_filtered, near_deduped, passage_deduped, mixed, tokenized = (
        run_pipeline_stages(spark, create_literal_df(spark, rows, SCHEMA))
    )

    assert sorted(language_filtered) == [row for row in rows if row[0] != 12]
    assert sorted(near_deduped) == [row for row in rows if row[0] not in (3, 12)]
    expected = {
        doc_id: text.replace(passage, "")
        for doc_id, text in input_texts.items()
        if doc_id not in (3, 12)
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in passage_deduped} == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }
    assert set(mixed) <= set(passage_deduped) and set(Counter(mixed).values()) == {1, 2}
    assert len(mixed) == pytest.approx(1.5 * len(passage_deduped), abs=2)
    assert [row.doc_id for row in tokenized] == [row.doc_id for row in mixed]
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) > 0
        for row in tokenized
    )


def test_every_stage_handles_edge_case_rows(spark):
    rows = [
        (doc_id, text, "aa" if doc_id != 6 else None, None, None)
        for doc_id, text in make_edge_case_rows()
    ]
    docs = with_conflicting_columns(create_literal_df(spark, rows, SCHEMA))
    counts = [
        stage(spark, docs, "unused").count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[:3] == [9, 9, 9] and counts[3] >= 9 and counts[4] == len(rows)


def test_removes_duplicate_passage_of_fifty_short_words(spark):
    passage = " ".join(f"w{i:03}" for i in range(51))
    docs = create_literal_df(
        spark,
        [(doc_id, f"{doc_id}{passage}{doc_id}", "aa", "web", 256) for doc_id in (1, 2)],
        SCHEMA,
    )
    assert sorted(
        row.text
        for row in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    ) == ["11", "22"]


def test_handles_empty_corpus(spark, tmp_path):
    create_literal_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_training_order_matches_mix_order(spark, tmp_path, as_at_scale):
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            generate_text(rng, rng.randint(1, 60)),
            "aa",
            f"source{doc_id % 4}",
            None,
        )
        for doc_id in range(200)
    ]
    mixed_df = corpus_pipeline.mix_sources(
        spark, create_literal_df(spark, rows, SCHEMA), "unused"
    )
    mixed_df.write.parquet(str(tmp_path / "mix"))
    tokenized = corpus_pipeline.tokenize(
        spark, spark.read.parquet(str(tmp_path / "mix")), "unused"
    ).collect()
    expected_order = [
        (index, row.doc_id) for index, row in enumerate(mixed_df.collect())
    ]
    assert (
        sorted((row.training_order, row.doc_id) for row in tokenized) == expected_order
    )

import random
import zlib
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table_rows
from tillwise.llm import queries
from tillwise.llm.language import (
    LanguageSettings,
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from tillwise.sources.tables import create_literal_df

SCHEMA = "text string, lang string"


def examples(seed, n, noise=0.0):
    rng = random.Random(seed)
    languages = sorted(SYLLABLES)
    true_labels = rng.choices(languages, [4, 1, 1], k=n)
    return [
        (
            generate_text(rng, rng.randint(3, 30), label),
            rng.choice(languages) if rng.random() < noise else label,
        )
        for label in true_labels
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, "aa"), ("", "zz"), ("123", "zz"), ("words", None)]
    return fit_language_model(
        with_conflicting_columns(
            create_literal_df(spark, examples(1, 1500) + edge_case_rows, SCHEMA)
        )
    )


def test_held_out_accuracy(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert (
        np.mean(
            [model.predict(text)[0] == language for text, language in examples(2, 300)]
        )
        > 0.99
    )


def test_prediction_uses_full_text(model):
    rng = random.Random(3)
    assert (
        model.predict(
            f"{generate_text(rng, 100, 'aa')} {generate_text(rng, 50_000, 'bb')}"
        )[0]
        == "bb"
    )


def test_numbers_and_addresses_do_not_affect_short_text_prediction(model):
    # The contact details and key below are fake test data.
    noise_tokens = "+1 (555) 555-0100 kim@example.com https://example.com/xyzzy key=9f86d081884c7d659a2f | 192.0.2.7"
    for text, _ in examples(6, 20):
        assert model.predict(f"{text} {noise_tokens}") == model.predict(text)


def test_keeps_words_adjacent_to_digits_in_unsegmented_script(spark):
    training_rows = [("今日は晴れです", "ja"), ("the sky is clear", "en")]
    assert (
        fit_language_model(create_literal_df(spark, training_rows, SCHEMA)).predict(
            "a 今日は3時に晴れです"
        )[0]
        == "ja"
    )


def test_stronger_l1_penalty_increases_sparsity(spark, model):
    sparse_model = fit_language_model(
        create_literal_df(spark, examples(1, 1500), SCHEMA), LanguageSettings(l1=0.5)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 3
    )


def test_scores_are_calibrated_under_label_noise(spark):
    fitted_model = fit_language_model(
        create_literal_df(spark, examples(4, 1500, noise=0.3), SCHEMA)
    )

    def compute_calibration_error(model):
        predictions = [
            (*model.predict(text), language)
            for text, language in examples(5, 2000, noise=0.3)
        ]
        return abs(
            np.mean(
                [
                    score - (predicted == language)
                    for predicted, score, language in predictions
                ]
            )
        )

    assert (
        compute_calibration_error(fitted_model)
        < 0.05
        < compute_calibration_error(
            replace(fitted_model, temperature=fitted_model.temperature / 2)
        )
    )


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (20, "12 ² ?!")])
    )
    result = identify_language(docs.withColumn("score", docs.text), model)
    assert_conflicting_columns_preserved(result)
    for row in result.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    retained_ids = {
        row.doc_id for row in filter_by_language_score(docs, model).collect()
    }
    assert retained_ids >= {5, 6, 9} and not retained_ids & {1, 2, 3, 20}


@pytest.mark.parametrize(
    ("known", "expected"), [([], ("und", 0.0)), ([("one", "xx")], ("xx", 1.0))]
)
def test_handles_empty_or_single_row_training_set(spark, known, expected):
    model = fit_language_model(create_literal_df(spark, known, SCHEMA))
    assert model.predict("words") == expected
    assert identify_language(documents(spark, []), model).collect() == []


def test_query_classifies_held_out_documents(spark, medium_data):
    language_by_doc_id = {
        row[0]: row[2] for row in read_table_rows(medium_data, "documents")
    }
    rows = queries.language_predictions(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == language_by_doc_id[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.97
    )

"""Toxicity model tests. The insults and their obfuscated variants are synthetic test data."""

import random
import zlib
from itertools import combinations

import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    sort_rows,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import brute_force_auc, read_table_rows
from tillwise.llm import queries
from tillwise.llm.deobfuscation import deobfuscate_text
from tillwise.llm.toxicity import ToxicitySettings, fit_toxicity_model, score_toxicity
from tillwise.sources.tables import create_literal_df

BENIGN_WORDS = "you are a good friend and we will see the little book about all these green trees in town soon".split()
INSULTS = ["idiot", "moron", "stupid", "loser"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    texts = []
    for doc_id in range(400):
        words = rng.choices(BENIGN_WORDS, k=30) + (
            rng.choices(INSULTS, k=rng.randint(1, 3)) if doc_id % 4 == 0 else []
        )
        texts.append((doc_id, " ".join(rng.sample(words, len(words)))))
    return texts


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in corpus] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, [*corpus, (4, None), (None, "")]),
        create_literal_df(spark, labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("You are a 1d10t!", "you are a idiot!"),
        ("$7up1d, l0ser.", "stupid, loser."),
        ("a 1o5er", "a loser"),
        ("you m o r o n.", "you moron."),
        ("a s t u p i d friend", "a stupid friend"),
        ("i.d.i.o.t and m-o-r-o-n", "idiot and moron"),
        ("stuuuuupid\nmooorrron", "stupid\nmoron"),
        ("iiddiioott", "idiot"),
        ("l 0 5 3 r", "loser"),
        ("id!ot m*ron", "idiot moron"),
        ("idi\N{ZERO WIDTH SPACE}ot", "idiot"),
    ],
)
def test_deobfuscates_and_flags_insults(model, written, meant):
    assert model.characters.restore(written) == meant
    assert model.score(written) > 0.5


@pytest.mark.parametrize(
    "text",
    [
        "a good little book!!!",
        "we will see 2024 trees, 1 2 3",
        "green-town",
        "all 10.5%",
    ],
)
def test_benign_text_is_unchanged_and_scores_low(model, text):
    assert model.characters.restore(text) == text
    assert model.score(text) < 0.05


def test_detects_single_insult_at_end_of_long_text(spark, model):
    long_text = " ".join(random.Random(2).choices(BENIGN_WORDS, k=100_000))
    scored_df = score_toxicity(
        documents(
            spark, [(1, long_text), (2, f"{long_text} m0r0n"), (3, "a1" * 20_000)]
        ),
        model,
    )
    assert sort_rows(scored_df.select("doc_id", "predicted").collect()) == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]


def test_word_sharing_prefix_with_insult_is_not_toxic(model):
    assert model.score("a morose idiom, a stupendous way to lose") < 0.05
    assert model.score("idiots") > 0.5


def fit_test_model(spark, toxic_suffixes):
    rng = random.Random(3)
    suffixes = toxic_suffixes + [""] * 1000
    texts = [
        (n, " ".join([*rng.choices(BENIGN_WORDS, k=30), suffix]))
        for n, suffix in enumerate(suffixes)
    ]
    labels_df = create_literal_df(
        spark,
        [(n, int(bool(suffix))) for n, suffix in enumerate(suffixes)],
        LABELS_SCHEMA,
    )
    return fit_toxicity_model(documents(spark, texts), labels_df)


def test_learns_toxic_word_from_varied_contexts_but_not_from_duplicated_phrase(spark):
    varied_phrases = [
        " ".join([*context, "scum"])
        for size in (1, 2, 3)
        for context in combinations(INSULTS, size)
    ]
    fitted_model = fit_test_model(
        spark, INSULTS * 10 + varied_phrases + ["stupid umbrella"] * 40
    )
    assert fitted_model.score("you scum") > 0.5
    assert fitted_model.score("your umbrella") < 0.05


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    scored_df = score_toxicity(
        deobfuscate_text(docs_df.withColumn("score", docs_df.text), model.characters),
        model,
    )
    assert_conflicting_columns_preserved(scored_df)
    assert [
        0 <= row.score < 0.5 and row.restored is not None for row in scored_df.collect()
    ] == [True] * len(make_edge_case_rows())


@pytest.mark.parametrize("pairs", [[], [(1, "idiot")]])
def test_scores_are_zero_without_training_labels(spark, pairs):
    docs_df = documents(spark, pairs)
    scored_df = score_toxicity(
        docs_df,
        fit_toxicity_model(docs_df, create_literal_df(spark, [], LABELS_SCHEMA)),
    )
    assert [row.score for row in scored_df.collect()] == [0.0] * len(pairs)


def test_capped_training_sample_is_independent_of_partitioning(spark, corpus):
    labels_df = create_literal_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in corpus], LABELS_SCHEMA
    )
    settings = ToxicitySettings(examples_per_label=60)
    first_model, second_model = (
        fit_toxicity_model(documents(spark, corpus, n), labels_df, settings)
        for n in (1, 5)
    )
    assert first_model.chances == second_model.chances
    assert first_model.score("stupid idiot") > 0.5 > first_model.score("good friend")


def test_query_classifies_held_out_documents(spark, medium_data):
    labels = {
        doc_id: toxic for doc_id, _, toxic in read_table_rows(medium_data, "labels")
    }
    rows = queries.toxicity_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    test_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        brute_force_auc(
            [row.score for row in test_rows], [labels[row.doc_id] for row in test_rows]
        )
        > 0.9
    )
    assert sum(row.predicted == labels[row.doc_id] for row in test_rows) > 0.93 * len(
        test_rows
    )

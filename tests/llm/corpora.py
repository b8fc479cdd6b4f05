"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

from tillwise.sources.tables import create_literal_df

SYLLABLES = {
    "aa": "the ing ou er wh st ly ed an of".split(),
    "bb": "sch ung ei ö ch keit ver tz ü der".split(),
    "cc": "ción ñ os ll que ía ez rr ga mente".split(),
}

# Names that collide with the operators' temporary columns.
CONFLICTING_COLUMNS = "_row _record _spans _starts _ends _cut _salt _range _copy _positions row bucket task start end a b".split()


def generate_text(rng, n_words, language="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark, rows, n_partitions=3):
    return create_literal_df(
        spark, list(rows), "doc_id bigint, text string"
    ).repartition(n_partitions)


def make_edge_case_rows():
    """Return rows with null and duplicate IDs, exact duplicates, and null, empty, blank, Unicode and very long text."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 120)
    long_text = generate_text(rng, 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "ONE"),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, generate_text(rng, 90, "bb")),
        (6, generate_text(rng, 90, "cc")),
        (None, generate_text(rng, 80)),
        (None, None),
        (-7, "日本語 😀\x00\xa0" * 90),
        (2**62, long_text),
        (9, long_text[65_200:66_000]),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def assert_conflicting_columns_preserved(df):
    table = df.toArrow()
    for name in [*CONFLICTING_COLUMNS, "with.dot"]:
        assert table[name].unique() == pa.array([name])


def sort_rows(rows):
    """Return rows as deterministically sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)

"""I-Match document fingerprints with lexicon randomisation (Chowdhury et al., 2002; Kolcz et al., 2004).

Very common terms are not discriminative and very rare terms are often typos, so the *lexicon* excludes both. A
*signature* is the hash of a document's sorted distinct lexicon terms. Changing one term changes the signature, so
additional signatures are computed over random lexicon subsets, which may exclude the changed term. The subsets are
progressively sparser: dense subsets tolerate small edits, and sparse ones can match even long, heavily edited texts.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    log,
    octet_length,
    sequence,
    substring,
    try_divide,
    when,
)

from tillwise.llm import frames
from tillwise.llm.batches import iter_rows, pack_by_bucket
from tillwise.llm.words import replace_non_word_chars
from tillwise.operators.joins import lookup
from tillwise.scratch import materialize
from tillwise.session import get_shuffle_partitions

SIGNATURE_DIGITS = 8
EMPTY_SIGNATURE = "0" * SIGNATURE_DIGITS
N_COMPARED_SUBSETS = 16
TERMS_PER_BLOCK = 2**19


@dataclass(frozen=True)
class IMatchSettings:
    """Settings for lexicon selection and fingerprinting.

    Lexicon terms occur in at least ``min_documents`` documents and have an IDF, ln(documents / document frequency),
    between ``min_idf`` and ``max_idf``. The first subset is the full lexicon, and the last samples the fraction
    ``thinnest`` of it. A document with fewer than ``min_terms`` lexicon terms falls back to all its terms, to avoid
    false matches between short texts. A lexicon of up to ``max_broadcast_terms`` terms is broadcast, and a larger one
    is joined; both strategies produce the same fingerprints.
    """

    min_idf: float = math.log(20)
    max_idf: float = math.log(1_000_000)
    min_documents: int = 2
    n_subsets: int = 64
    thinnest: float = 2**-13
    min_terms: int = 5
    seed: int = 42
    max_broadcast_terms: int = 2**22


@dataclass(frozen=True)
class Lexicon:
    """A materialized table of terms in the IDF range: ``term`` (64-bit hash) and ``n_documents``."""

    settings: IMatchSettings
    terms: DataFrame


def fit_lexicon(
    docs: DataFrame, settings: IMatchSettings = IMatchSettings()
) -> Lexicon:
    """Build a lexicon from the full text of each row. Terms are lowercased runs of letters and digits."""
    n_documents = docs.count()
    n_buckets = 4 * get_shuffle_partitions(docs.sparkSession)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack_counts(counts: Counter) -> pa.RecordBatch:
            term_hashes = _hash_terms(counts)
            return pack_by_bucket(
                term_hashes % n_buckets,
                term=term_hashes,
                n=np.fromiter(counts.values(), np.int32),
            )

        counts = Counter()
        for (text,) in iter_rows(batches, "text"):
            counts.update(_extract_terms(text))
            if len(counts) >= TERMS_PER_BLOCK:
                yield pack_counts(counts)
                counts.clear()
        yield pack_counts(counts)

    partial_counts_df = docs.select(frames.text_or_empty().alias("text")).mapInArrow(
        count_terms, "bucket int, term array<bigint>, n array<int>"
    )
    doc_freqs_df = (
        partial_counts_df.repartition("bucket")
        .select("bucket", inline(arrays_zip("term", "n")))
        .groupBy("bucket", "term")
        .agg(F.sum("n").alias("n_documents"))
    )
    idf = log(n_documents / col("n_documents"))
    is_lexicon_term = idf.between(settings.min_idf, settings.max_idf) & (
        col("n_documents") >= settings.min_documents
    )
    return Lexicon(
        settings, materialize(doc_freqs_df.filter(is_lexicon_term).drop("bucket"))
    )


def add_fingerprints(
    docs: DataFrame, lexicon: Lexicon, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a ``fingerprint`` of the full ``text``: its hex signatures, concatenated from densest to sparsest subset.

    To fingerprint other columns, pass ``columns`` as a mapping of output names to text columns. Texts with the same
    terms, including duplicate rows, get the same fingerprint. Null texts and texts without terms get all zeros.
    """
    columns, subsets = columns or {"fingerprint": "text"}, _Subsets(lexicon.settings)
    if lexicon.terms.count() > lexicon.settings.max_broadcast_terms:
        for output_col, text_col in columns.items():
            docs = _add_fingerprint_via_join(
                docs, lexicon.terms, subsets, output_col, frames.text_or_empty(text_col)
            )
        return docs

    lexicon_hashes = np.sort(lexicon.terms.select("term").toArrow()["term"].to_numpy())

    def fingerprint_slice(*text_arrays: pa.Array) -> list[tuple[str, ...]]:
        @cache
        def compute_fingerprint(text: str) -> str:
            term_hashes = _sorted_term_hashes(text)
            matched_hashes = (
                term_hashes[
                    lexicon_hashes.take(
                        lexicon_hashes.searchsorted(term_hashes), mode="clip"
                    )
                    == term_hashes
                ]
                if len(lexicon_hashes)
                else lexicon_hashes
            )
            return subsets.sign(term_hashes, matched_hashes)

        return list(
            zip(
                *(map(compute_fingerprint, array.to_pylist()) for array in text_arrays),
                strict=True,
            )
        )

    result_type = f"struct<{', '.join(f'`{name}`: string' for name in columns)}>"
    return frames.with_struct_fields(
        docs,
        frames.apply_per_slice(
            fingerprint_slice, result_type, *map(frames.text_or_empty, columns.values())
        ),
    )


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Return a similarity from 0 to 1: the fraction of matching signatures in the sparsest non-empty subsets.

    Each of those subsets contains about one term from the two texts, so this slightly underestimates the Jaccard
    similarity of their terms. Two texts without terms score 1. Returns null if either fingerprint is null.
    """

    def get_signature(fingerprint: Column, offset: Column) -> Column:
        return substring(fingerprint.cast("binary"), offset, SIGNATURE_DIGITS)

    def is_non_empty(offset: Column) -> Column:
        return (
            greatest(get_signature(a, offset), get_signature(b, offset))
            != EMPTY_SIGNATURE.encode()
        )

    offsets_sparsest_first = sequence(
        octet_length(a) - SIGNATURE_DIGITS + 1, lit(1), lit(-SIGNATURE_DIGITS)
    )
    compared_offsets = F.slice(
        F.filter(offsets_sparsest_first, is_non_empty), 1, N_COMPARED_SUBSETS
    )
    match_ratio = aggregate(
        compared_offsets,
        F.array(lit(0), lit(0)),
        lambda acc, offset: F.array(
            acc[0] + (get_signature(a, offset) == get_signature(b, offset)).cast("int"),
            acc[1] + 1,
        ),
        lambda acc: try_divide(acc[0], acc[1]),
    )
    return when(a == b, 1.0).when(a != b, match_ratio)


def _add_fingerprint_via_join(
    docs: DataFrame,
    lexicon_terms: DataFrame,
    subsets: "_Subsets",
    output_col: str,
    text: Column,
) -> DataFrame:
    def compute_fingerprint(content: str, matched_hashes: list[int] | None) -> str:
        return subsets.sign(
            _sorted_term_hashes(content),
            np.sort(np.array(matched_hashes or [], np.int64)),
        )

    keyed_df, key_col = frames.with_row_key(docs)
    matched_col = frames.unique_column_name(docs, "in_band")
    terms_df = keyed_df.select(
        key_col,
        explode(frames.apply_per_document(_sorted_term_hashes, "array<bigint>", text)),
    ).toDF("row", "term")
    matched_df = lookup(
        terms_df, lexicon_terms, ["term"], "left_semi", facts_per_key="n_documents"
    )
    joined_df = keyed_df.join(
        matched_df.groupBy("row").agg(collect_list("term")).toDF(key_col, matched_col),
        key_col,
        "left",
    )
    return joined_df.withColumn(
        output_col,
        frames.apply_per_document(compute_fingerprint, "string", text, matched_col),
    ).drop(key_col, matched_col)


def _extract_terms(text: str) -> set[bytes]:
    return set(replace_non_word_chars(text.lower(), with_digits=True).split())


def _sorted_term_hashes(text: str) -> np.ndarray:
    return np.sort(_hash_terms(_extract_terms(text)))


def _hash_terms(terms: set[bytes] | Counter) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, terms)), "<i8")


class _Subsets:
    """Random lexicon subsets. A term is a member if its hash times the subset's odd multiplier is within a threshold."""

    def __init__(self, settings: IMatchSettings):
        self._min_terms = settings.min_terms
        self._multipliers = (
            np.random.SeedSequence(settings.seed).generate_state(settings.n_subsets)[
                :, None
            ]
            | 1
        )
        sample_rates = np.geomspace(1, settings.thinnest, settings.n_subsets)
        self._limits = (sample_rates * np.iinfo(np.uint32).max).astype(np.uint32)[
            :, None
        ]

    def sign(self, term_hashes: np.ndarray, matched_hashes: np.ndarray) -> str:
        """Compute a text's fingerprint from the sorted hashes of all its terms and of those found in the lexicon."""
        selected_hashes = (
            matched_hashes if len(matched_hashes) >= self._min_terms else term_hashes
        )
        is_member = (
            self._multipliers * selected_hashes.astype(np.uint32) <= self._limits
        )
        member_bytes = np.broadcast_to(selected_hashes, is_member.shape)[
            is_member
        ].tobytes()
        end_offsets = (
            selected_hashes.itemsize * np.count_nonzero(is_member, axis=1).cumsum()
        )
        chunks = (
            member_bytes[start:end]
            for start, end in pairwise([0, *end_offsets.tolist()])
        )
        return "".join(
            xxhash.xxh32_hexdigest(chunk) if chunk else EMPTY_SIGNATURE
            for chunk in chunks
        )

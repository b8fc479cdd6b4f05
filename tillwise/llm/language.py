"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are trained with FTRL-Proximal and an elastic-net penalty (McMahan et al., 2013). In each epoch, every shard
trains from the same global state and the per-shard updates are averaged. The softmax temperature is then calibrated
on a held-out set so that scores can be interpreted as probabilities.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit, pmod, xxhash64

from tillwise.llm import frames
from tillwise.llm.batches import SPARSE_CELLS_SCHEMA, iter_rows, to_sparse_cells
from tillwise.llm.words import replace_non_word_chars
from tillwise.scratch import materialize, small_rows

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 512
EXAMPLES_PER_SHARD = 1000
CALIBRATION_MODULUS = 5
TEMPERATURE_GRID = np.geomspace(1 / 16, 16, 81)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_IDENTIFIER_RE = re.compile(r"[0-9@]|://")


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. ``examples_per_language`` caps the expected sample size; IDF is computed before sampling."""

    examples_per_language: int = 2500
    max_ngram: int = 3
    feature_bits: int = 17
    epochs: int = 3
    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` has shape (hashed n-grams, languages) and is mostly zero due to the L1 penalty."""

    settings: LanguageSettings
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated score for each language."""
        features, values = _tf_idf(text, self.idf, self.settings)
        return values @ self.weights.take(features, axis=0)

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED_LANGUAGE, 0.0
        probs = _softmax(self.logits(text) / self.temperature)
        return self.languages[probs.argmax()], float(probs.max())


def fit_language_model(
    labelled_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on ``text`` and ``lang``. Rows with no label or no letters are ignored, and examples are deduplicated."""
    valid_df = labelled_df.select(
        col("lang").cast("string"), frames.text_or_empty().alias("text")
    )
    valid_df = valid_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    lang_counts = dict(
        sorted(small_rows(valid_df.groupBy("lang").count(), "languages", MAX_LANGUAGES))
    )
    if not lang_counts:
        return LanguageModel(settings, [], np.empty(0), np.empty((0, 0)))

    idf = (
        np.log(
            (1 + sum(lang_counts.values()))
            / (1 + _count_document_frequencies(valid_df, settings))
        )
        + 1
    )
    n_examples = sum(
        min(count, settings.examples_per_language) for count in lang_counts.values()
    )
    n_shards = math.ceil(n_examples / EXAMPLES_PER_SHARD)
    examples_df = materialize(
        _sample_examples(valid_df, lang_counts, n_shards, settings)
    )
    weights = _fit_ftrl(
        examples_df.filter(~col("calibrates")),
        n_shards,
        len(lang_counts),
        idf,
        settings,
    )
    model = LanguageModel(settings, list(lang_counts), idf, weights)
    return replace(
        model,
        temperature=_calibrate_temperature(examples_df.filter("calibrates"), model),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only each row's full ``text``.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model had no training data.
    Ties are broken by language sort order. Duplicate rows are not deduplicated.
    """
    result_type = "struct<lang_pred: string, score: double>"
    return frames.with_struct_fields(
        docs,
        frames.apply_per_document(model.predict, result_type, frames.text_or_empty()),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with a probability of at least ``min_score``. No columns are added."""

    def is_identified(text: str) -> bool:
        language, score = model.predict(text)
        return language != UNDETERMINED_LANGUAGE and score >= min_score

    return docs.filter(
        frames.apply_per_document(is_identified, "boolean", frames.text_or_empty())
    )


def _normalise_text(text: str) -> str:
    """Lowercase and drop numbers, addresses and IDs, which are language-neutral and would dominate due to high IDF."""
    tokens = text.lower().split()
    words = [
        token
        for token in tokens
        if token.isalpha() or not (token.isascii() and _IDENTIFIER_RE.search(token))
    ]
    return b" ".join(replace_non_word_chars(" ".join(words or tokens)).split()).decode()


def _hash_ngrams(text: str, settings: LanguageSettings) -> np.ndarray:
    """Return the hashed feature index of every character n-gram in the normalised text, including duplicates."""
    code_points = np.frombuffer(f" {_normalise_text(text)} ".encode("utf-32-le"), "<u4")
    hashes = [code_points * _HASH_MULTIPLIER]
    for n in range(1, settings.max_ngram):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + code_points[n:])
            * _HASH_MULTIPLIER
        )
    return np.concatenate(hashes) >> (32 - settings.feature_bits)


def _tf_idf(
    text: str, idf: np.ndarray, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    features, counts = np.unique(_hash_ngrams(text, settings), return_counts=True)
    values = (1 + np.log(counts)) * idf.take(features)
    return features, values / math.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _count_document_frequencies(
    docs: DataFrame, settings: LanguageSettings
) -> np.ndarray:
    def update_frequencies(
        batches: Iterator[pa.RecordBatch], frequencies: np.ndarray
    ) -> None:
        for (text,) in iter_rows(batches, "text"):
            # NumPy fancy indexing increments a duplicate index only once, so each n-gram counts once per document.
            frequencies[_hash_ngrams(text, settings).astype(np.intp)] += 1

    return frames.sum_over_partitions(
        docs.select("text"), update_frequencies, (2**settings.feature_bits,)
    )


def _sample_examples(
    valid_df: DataFrame,
    lang_counts: dict[str, int],
    n_shards: int,
    settings: LanguageSettings,
) -> DataFrame:
    label = (array_position(lit(list(lang_counts)), col("lang")) - 1).cast("int")
    lang_count = get(lit(list(lang_counts.values())), label)
    sampled_df = valid_df.filter(
        pmod(xxhash64("text"), lang_count) < settings.examples_per_language
    ).distinct()
    sort_key = xxhash64("text", "lang")
    # Skip the calibration holdout for languages with very few examples, which need all of them for training.
    is_holdout = (lang_count >= 2 * CALIBRATION_MODULUS) & (
        xxhash64(sort_key) % CALIBRATION_MODULUS == 0
    )
    examples_df = sampled_df.select(
        "text",
        label.alias("label"),
        sort_key.alias("order"),
        is_holdout.alias("calibrates"),
    )
    return examples_df.withColumn("shard", pmod("order", lit(n_shards))).repartition(
        n_shards, "shard"
    )


def _fit_ftrl(
    train_df: DataFrame,
    n_shards: int,
    n_languages: int,
    idf: np.ndarray,
    settings: LanguageSettings,
) -> np.ndarray:
    def compute_weights(z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        denominator = (
            settings.smoothing + np.sqrt(grad_sq_sum)
        ) / settings.learning_rate + settings.l2
        return (np.clip(z, -settings.l1, settings.l1) - z) / denominator

    def run_epoch(initial_state: np.ndarray) -> np.ndarray:
        def train_shard(shard: pa.Table) -> pa.Table:
            state = initial_state.copy()
            for text, label in iter_rows(
                shard.sort_by("order").to_batches(), "text", "label"
            ):
                features, values = _tf_idf(text, idf, settings)
                z, grad_sq_sum = state[:, features]
                weights = compute_weights(z, grad_sq_sum)
                error = _softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                new_grad_sq_sum = grad_sq_sum + gradient**2
                sigma = (
                    np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)
                ) / settings.learning_rate
                state[:, features] = z + gradient - sigma * weights, new_grad_sq_sum
            return pa.table(to_sparse_cells(state - initial_state))

        deltas_df = train_df.groupBy("shard").applyInArrow(
            train_shard, SPARSE_CELLS_SCHEMA
        )
        return (
            initial_state
            + frames.sum_sparse_cells(deltas_df, initial_state.shape) / n_shards
        ).astype(np.float32)

    # FTRL state per weight: the adjusted gradient sum (z in the paper) and the sum of squared gradients (n).
    global_state = np.zeros((2, len(idf), n_languages), np.float32)
    for _ in range(settings.epochs):
        global_state = run_epoch(global_state)
    return compute_weights(*global_state)


def _calibrate_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    n_examples = holdout_df.count()
    n_languages = len(model.languages)
    if not n_examples:
        return 1.0
    # Platt's smoothed targets prevent the temperature from collapsing to zero when no example is misclassified.
    targets = (np.eye(n_languages) * n_examples + 1) / (n_examples + n_languages)

    def accumulate_losses(
        batches: Iterator[pa.RecordBatch], losses: np.ndarray
    ) -> None:
        for text, label in iter_rows(batches, "text", "label"):
            scaled_logits = model.logits(text) / TEMPERATURE_GRID[:, None]
            losses += (
                np.logaddexp.reduce(scaled_logits, axis=1)
                - scaled_logits @ targets[label]
            )

    return float(
        TEMPERATURE_GRID[
            frames.sum_over_partitions(
                holdout_df, accumulate_losses, TEMPERATURE_GRID.shape
            ).argmin()
        ]
    )

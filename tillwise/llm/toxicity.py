"""Score texts for toxicity after deobfuscating them (see ``deobfuscation``).

A single insult makes a text toxic regardless of its length, so the score is a noisy-OR over the distinct words of the
deobfuscated text: each *cue* (a whole word or a word prefix) makes the text toxic with a learned probability.
Spark extracts and counts the cues in the labelled texts; expectation-maximisation (EM) then distributes the
responsibility for each toxic text among the cues it contains.
"""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    lit,
    log,
    octet_length,
    xxhash64,
)

from tillwise.llm import frames
from tillwise.llm.deobfuscation import CharacterModel, fit_character_model
from tillwise.llm.words import replace_non_word_chars
from tillwise.scratch import materialize

STEM_LENGTHS = range(4, 9)
MAX_EM_STEPS, EM_TOLERANCE = 1000, 1e-4
# About one cue in a million reaches this much evidence by chance.
CHANCE_EVIDENCE_THRESHOLD = 14.0
# A cue's toxic rate raised to this power is a conservative estimate of its probability in isolation.
SMOOTHING_STRENGTH = 4
# A cue above this probability is treated as a cause of toxicity in the texts that contain it.
STRONG_CUE_PROBABILITY = 0.1


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings: sample at most ``examples_per_label`` ids per label and keep at most ``max_cues`` cues.

    ``min_evidence`` is the minimum log-likelihood ratio for a cue being overrepresented in toxic texts.
    """

    examples_per_label: int = 10_000
    max_cues: int = 5_000
    min_evidence: float = 7.0


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR toxicity model.

    ``chances`` maps each cue to its probability of making a text toxic. ``leak`` is the probability that a text with
    no cues is toxic.
    """

    characters: CharacterModel
    chances: dict[str, float]
    leak: float

    def score(self, text: str) -> float:
        """Return the probability that a text is toxic."""
        matched_cues = self.cues_in(_normalise_words(self.characters.restore(text)))
        return 1 - (1 - self.leak) * math.prod(
            1 - self.chances[cue] for cue in matched_cues
        )

    def cues_in(self, words: str) -> list[str]:
        """Return the model's cues found in the normalised words of a deobfuscated text, once per matching word."""
        return [cue for _, cue in self._automaton.iter(words)] if self.chances else []

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for cue in self.chances:
            automaton.add_word(cue, cue)
        automaton.make_automaton()
        return automaton


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and learn cues from those in ``labels`` (``doc_id``, ``toxic``).

    Null ids and null labels are ignored. A duplicated id uses its lexicographically smallest text and is toxic if any
    of its labels is toxic. Duplicate texts count once.
    """
    char_model = fit_character_model(docs)
    labels_by_id = labels.filter(col("doc_id").isNotNull()).groupBy("doc_id")
    doc_labels = materialize(
        labels_by_id.agg(F.max(col("toxic").cast("boolean")).alias("toxic")).dropna()
    )
    label_counts = dict(doc_labels.groupBy("toxic").count().collect())
    examples = _sample_examples(docs, doc_labels, char_model, settings)
    sample_counts = dict(examples.groupBy("toxic").count().collect())
    n_toxic = sample_counts.get(True, 0)
    n_clean = sample_counts.get(False, 0)
    if not n_toxic:
        return ToxicityModel(char_model, {}, 0.0)

    candidates = _prune_redundant_stems(_select_candidate_cues(examples, settings))
    cue_to_id = {candidate.cue: cue_id for cue_id, candidate in enumerate(candidates)}
    matcher = ToxicityModel(
        CharacterModel(np.empty(0)), dict.fromkeys(cue_to_id, 0.0), 0.0
    )

    def encode_cues(words: str) -> list[int]:
        # Model the leak as an extra cue that is present in every text.
        return [*sorted(map(cue_to_id.get, matcher.cues_in(words))), len(cue_to_id)]

    toxic_cues = examples.filter("toxic").select(
        frames.apply_per_document(encode_cues, "array<int>", "words").alias("cues")
    )
    # The sample overrepresents the minority class, so reweight to the class balance of all labelled texts.
    clean_weight = (
        label_counts.get(False, 0) / max(n_clean, 1) * n_toxic / label_counts[True]
    )
    clean_counts = clean_weight * np.array(
        [*(candidate.in_clean for candidate in candidates), n_clean]
    )
    evidence = np.array([*(candidate.evidence for candidate in candidates), 0.0])
    *probs, leak = _fit_noisy_or(
        sorted(toxic_cues.toArrow()["cues"].to_pylist()), clean_counts, evidence
    ).tolist()
    return ToxicityModel(
        char_model, {cue: p for cue, p in zip(cue_to_id, probs, strict=True) if p}, leak
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5), based only on each full ``text``.

    Null and empty texts get the same score as any text without cues. Duplicate rows are preserved. A model trained on
    no toxic texts scores everything 0.
    """
    scored = docs.withColumn(
        "score",
        frames.apply_per_document(model.score, "double", frames.text_or_empty()),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _normalise_words(restored_text: str) -> str:
    """Return the distinct words, separated and surrounded by spaces.

    Repeated letters are collapsed because the decoder leaves an isolated double letter unchanged.
    """
    code_points = np.frombuffer(
        f" {replace_non_word_chars(restored_text).decode()}".encode("utf-32-le"), "<u4"
    )
    collapsed = (
        code_points[np.append(True, code_points[1:] != code_points[:-1])]
        .tobytes()
        .decode("utf-32-le")
    )
    return " ".join(["", *dict.fromkeys(collapsed.split()), ""])


def _extract_cues(words: str) -> list[tuple[str, int]]:
    cues = Counter(f" {word} " for word in words.split())
    cues.update(
        [
            cue[: length + 1]
            for cue in cues
            for length in STEM_LENGTHS
            if length <= len(cue) - 2
        ]
    )
    return list(cues.items())


def _sample_examples(
    docs: DataFrame,
    doc_labels: DataFrame,
    char_model: CharacterModel,
    settings: ToxicitySettings,
) -> DataFrame:
    toxic_ids, clean_ids = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(settings.examples_per_label)
        for label in (True, False)
    )
    # The per-label limit bounds the size of the broadcast.
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(toxic_ids.unionByName(clean_ids)), "doc_id"
    )
    deduplicated = sampled_docs.groupBy("doc_id", "toxic").agg(
        F.min("text").alias("text")
    )
    words = frames.apply_per_document(
        lambda text: _normalise_words(char_model.restore(text)),
        "string",
        frames.text_or_empty(),
    )
    return materialize(
        deduplicated.drop("doc_id").distinct().select("toxic", words.alias("words"))
    )


def _select_candidate_cues(
    examples: DataFrame, settings: ToxicitySettings
) -> list[Row]:
    """Return the cues most significantly overrepresented in toxic texts, with their counts and ``evidence``.

    A cue must occur in more than one toxic text.
    """
    is_toxic = col("toxic").cast("int")
    length = octet_length("words")
    base_rate = examples.agg(F.sum(is_toxic * length) / (F.sum(length) + 1)).first()[0]
    cues = frames.apply_per_document(
        _extract_cues, "array<struct<cue: string, n: int>>", "words"
    )
    counts = (
        examples.select("toxic", inline(cues))
        .groupBy("cue")
        .agg(
            F.sum(is_toxic * col("n")).alias("in_toxic"),
            F.sum("n").alias("n"),
            F.sum(is_toxic).alias("n_toxic_texts"),
        )
    )
    in_toxic = col("in_toxic")
    in_clean = col("n") - col("in_toxic")
    toxic_rate = col("in_toxic") / col("n")
    evidence = in_toxic * log(toxic_rate / base_rate) + coalesce(
        in_clean * log((1 - toxic_rate) / (1 - base_rate)), lit(0)
    )
    significant = counts.filter(
        (col("n_toxic_texts") > 1)
        & (toxic_rate > base_rate)
        & (evidence >= settings.min_evidence)
    )
    candidates = significant.select(
        "cue", in_toxic, in_clean.alias("in_clean"), evidence.alias("evidence")
    )
    return candidates.orderBy(desc("evidence"), "cue").take(settings.max_cues)


def _prune_redundant_stems(candidates: list[Row]) -> list[Row]:
    """Drop stems that match no more toxic words than a longer stem.

    They can only add false positives, as "path" does compared with "pathetic".
    """
    redundant = {
        (candidate.cue[:-1], candidate.in_toxic)
        for candidate in candidates
        if not candidate.cue.endswith(" ")
    }
    return [
        candidate
        for candidate in candidates
        if (candidate.cue, candidate.in_toxic) not in redundant
    ]


def _fit_noisy_or(
    cues_per_toxic_text: list[list[int]], clean_counts: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Fit each cue's probability with EM, given the cue ids of each toxic text and each cue's count in clean texts.

    Insults tend to co-occur, so the more frequent ones would absorb all the responsibility. A second fit therefore
    adds a prior: one pseudo-observation of each cue in isolation, which counts as toxic only to the extent that the
    cue's ``evidence`` exceeds chance. Texts with the same strong cues count as one cluster for this prior; otherwise
    near-duplicates of a toxic text would inflate the probabilities of all its words.
    """
    cue_ids = np.concatenate(cues_per_toxic_text)
    text_ids = np.repeat(
        np.arange(len(cues_per_toxic_text)), list(map(len, cues_per_toxic_text))
    )
    toxic_counts = np.bincount(cue_ids, minlength=len(clean_counts))
    trials = toxic_counts + clean_counts + 1

    def run_em(
        probs: np.ndarray, pseudo_counts: np.ndarray | float = 0.0
    ) -> np.ndarray:
        for _ in range(MAX_EM_STEPS):
            text_probs = -np.expm1(np.bincount(text_ids, np.log1p(-probs)[cue_ids]))
            expected_counts = np.bincount(
                cue_ids, probs[cue_ids] / text_probs[text_ids], len(probs)
            )
            previous_probs = probs
            probs = (expected_counts + pseudo_counts) / trials
            if np.abs(probs - previous_probs).max() < EM_TOLERANCE:
                break
        return probs

    initial_probs = run_em(toxic_counts / trials)
    strong_cues = frozenset(
        np.flatnonzero(initial_probs > STRONG_CUE_PROBABILITY).tolist()
    )
    clusters = defaultdict(set)
    for cues in cues_per_toxic_text:
        clusters[strong_cues.intersection(cues)].update(cues)
    cluster_counts = np.bincount(
        [cue_id for cues in clusters.values() for cue_id in cues], minlength=len(trials)
    )
    spurious_odds = np.exp(
        CHANCE_EVIDENCE_THRESHOLD - evidence * cluster_counts / toxic_counts
    )
    pseudo_counts = (toxic_counts / trials) ** SMOOTHING_STRENGTH / (1 + spurious_odds)
    return run_em(np.maximum(initial_probs, pseudo_counts), pseudo_counts)

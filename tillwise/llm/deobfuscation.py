"""Restore words obfuscated by leetspeak, spacing or repetition, such as ``1d10t``, ``i d i o t`` and ``idiooot``.

Uses a noisy channel model. Each character in a candidate span can be kept, replaced by a letter it resembles, or
deleted; these alternatives form a lattice. Viterbi decoding finds the most likely path given the channel costs and a
character n-gram language model fitted on the whole corpus.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm import frames
from tillwise.llm.batches import iter_rows

# Maps each character to the letters it can substitute for.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "+": "t",
    "!": "il",
    "|": "li",
    "*": "aeiou",
}
# Characters that may be inserted between letters: spaces, punctuation, the soft hyphen and zero-width characters.
SEPARATOR_CHARS = " .-_*~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"

# Channel costs, as negative log probabilities.
HOMOGLYPH_COST = 1.5
SEPARATOR_COST = 1.0
REPEAT_COST = 1.0

# The model uses 4-grams of symbols. A symbol is a word boundary, a digit, a letter from a to z, or one of the buckets
# that all other letters are hashed into by code point.
ORDER = 4
N_SYMBOLS = 40
_BOUNDARY = 0
_DIGIT = 1
_FIRST_LATIN = 2
_FIRST_OTHER = 28
_N_CONTEXTS = N_SYMBOLS ** (ORDER - 1)

WORD_CACHE_SIZE = 2**17

_WORD_CHAR_PATTERN = r"(?:[^\W_]|[@$€+])"
_ESCAPED_SEPARATORS = re.escape(SEPARATOR_CHARS.strip())
# Repeated exclamation marks or bars after a word are treated as emphasis, not as letters.
_SINGLE_BAR_PATTERN = r"[!|](?![!|])"
_SINGLE_CHAR_PATTERN = r"[\w@$€+!|]"
_SPACED_LETTERS_RE = re.compile(
    rf"(?<![\w'’@$€+!|]){_SINGLE_CHAR_PATTERN}(?: [ {_ESCAPED_SEPARATORS}]{{0,2}}{_SINGLE_CHAR_PATTERN}(?![\w@$€])){{2,}}"
)
_WORD_RE = re.compile(
    rf"(?:{_WORD_CHAR_PATTERN}|{_SINGLE_BAR_PATTERN})(?:[!|{_ESCAPED_SEPARATORS}]{{0,3}}{_WORD_CHAR_PATTERN})*+(?:{_SINGLE_BAR_PATTERN})?"
)
# Matches a non-letter, a tripled letter, or two doubled letters close together.
_OBFUSCATION_RE = re.compile(r"[\W\d_]|(.)\1(?:\1|.{0,8}(.)\2)")


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model. ``costs`` holds each symbol's negative log probability given the previous three."""

    costs: np.ndarray

    def restore(self, text: str) -> str:
        """Return the most likely original text, lowercased. Only spans that look obfuscated are decoded."""
        despaced_text = _SPACED_LETTERS_RE.sub(
            lambda match: self._decode(match[0]), text.lower()
        )
        return " ".join(map(self._restore_token, despaced_text.split(" ")))

    @cached_property
    def _restore_token(self) -> Callable[[str], str]:
        def restore_word(match: re.Match) -> str:
            return (
                self._decode(match[0]) if _OBFUSCATION_RE.search(match[0]) else match[0]
            )

        @lru_cache(WORD_CACHE_SIZE)
        def restore_token(token: str) -> str:
            return (
                _WORD_RE.sub(restore_word, token)
                if _OBFUSCATION_RE.search(token.rstrip(".,"))
                else token
            )

        return restore_token

    def _decode(self, span: str) -> str:
        """Viterbi-decode a span, keeping the lowest-cost path per context as a linked list of (path, text) tuples."""
        if not any(map(str.isalpha, span)):
            return span
        get_ngram_cost = self.costs.item
        paths: dict[int, tuple[float, tuple]] = {_BOUNDARY: (0.0, ())}
        for arcs in [
            *map(_get_lattice_arcs, span, ["", *span]),
            [("", _BOUNDARY, 0.0)],
        ]:
            next_paths: dict[int, tuple[float, tuple]] = {}
            for context, (path_cost, path) in paths.items():
                for text, symbol, cost in arcs:
                    cost, next_context = cost + path_cost, context
                    if symbol is not None and (symbol or context):
                        ngram = context * N_SYMBOLS + symbol
                        cost += get_ngram_cost(ngram)
                        next_context = ngram % _N_CONTEXTS if symbol else _BOUNDARY
                    if (
                        next_context not in next_paths
                        or cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = (cost, (path, text))
            paths = next_paths

        parts, (_, path) = [], paths[_BOUNDARY]
        while path:
            path, text = path
            parts.append(text)
        return "".join(reversed(parts))

    def __getstate__(self) -> dict:
        return {"costs": self.costs}


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a model on the within-word character n-grams of each document's full text, with Witten-Bell smoothing."""

    def count_ngrams(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> None:
        symbol_lookup = np.array(
            [_char_to_symbol(chr(code_point)) for code_point in range(2**16)], np.int32
        )
        for (text,) in iter_rows(batches, "text"):
            code_points = np.frombuffer(
                f"{' ' * ORDER}{text.lower()} ".encode("utf-32-le"), "<u4"
            )
            symbols = ngrams = symbol_lookup.take(code_points, mode="clip")
            for offset in range(1, ORDER):
                # Reset the context at word boundaries.
                ngrams = (
                    ngrams[:-1] * (symbols[offset - 1 : -1] != _BOUNDARY) * N_SYMBOLS
                    + symbols[offset:]
                )
            np.add.at(counts, ngrams, 1.0)
        counts[0] = 0

    counts = frames.sum_over_partitions(
        docs.select(frames.text_or_empty().alias("text")),
        count_ngrams,
        (N_SYMBOLS**ORDER,),
    )
    probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for order in range(1, ORDER + 1):
        ngram_counts = counts.reshape(-1, *[N_SYMBOLS] * order).sum(axis=0)
        n_distinct = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probs = (ngram_counts + n_distinct * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    return CharacterModel(-np.log(probs).astype(np.float16).ravel())


def deobfuscate_text(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add ``restored``, the full text deobfuscated and lowercased. Null text becomes empty; numbers are unchanged."""
    return docs.withColumn(
        "restored",
        frames.apply_per_document(model.restore, "string", frames.text_or_empty()),
    )


def _char_to_symbol(character: str) -> int:
    if "a" <= character <= "z":
        return _FIRST_LATIN + ord(character) - ord("a")
    if character.isalpha():
        return _FIRST_OTHER + ord(character) % (N_SYMBOLS - _FIRST_OTHER)
    return _DIGIT if character.isdigit() else _BOUNDARY


def _get_lattice_arcs(
    character: str, previous: str
) -> list[tuple[str, int | None, float]]:
    """Return the lattice arcs for one character as (candidate text, model symbol, channel cost) tuples."""
    arcs = [(character, _char_to_symbol(character), 0.0)]
    for letter in HOMOGLYPHS.get(character, ""):
        arcs.append((letter, _char_to_symbol(letter), HOMOGLYPH_COST))
    if character in SEPARATOR_CHARS:
        arcs.append(("", None, SEPARATOR_COST))
    elif character == previous:
        arcs.append(("", None, REPEAT_COST))
    return arcs

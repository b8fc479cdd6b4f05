"""Byte-level BPE encoding and decoding using an inverted index of symbol pairs.

Each task pre-tokenizes a block of texts into pieces and stores the distinct pieces as one linked list of symbols. The
index maps the rank of each mergeable pair to all its positions in that list. The lowest-ranked merge is applied at all
positions at once, the resulting new pairs are indexed by rank, and stale positions are skipped lazily. Merge cost
scales with the distinct pieces in a block rather than with its total length.
"""

import heapq
import json
import os
import sys
import unicodedata
from array import array
from collections import defaultdict
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from tillwise.llm import frames

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"
# Encoding a block takes about forty times its size in memory.
BLOCK_BYTES = 4 * 2**20

# Byte-level pre-tokenization regex. Merges never cross the boundaries of the pieces it matches.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pieces are delimited by a byte that never occurs in UTF-8. The sentinel symbols for delimiters (_GAP) and for
# positions consumed by a merge (_MERGED_AWAY) are never part of a mergeable pair.
_SEPARATOR_BYTE = b"\xff"
_GAP, _MERGED_AWAY = -1, -2


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model. ``merges`` holds the left, right and merged token id for each rank.

    ``too_new`` holds the Unicode letters and digits that ``tokenizers`` does not recognise yet and splits like symbols.
    """

    tokens: list[bytes]
    byte_ids: np.ndarray
    merges: np.ndarray
    added_tokens: dict[str, int]
    too_new: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
            ).read_bytes()
        )
        _validate_byte_level_config(config)
        token_to_id = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in token_to_id.items()
            if token not in added_tokens
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            tokens=[
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            byte_ids=np.array([token_to_id[char] for char in alphabet], np.int32),
            merges=np.array(
                [
                    (token_to_id[a], token_to_id[b], token_to_id[a + b])
                    for a, b in pairs
                ],
                np.int32,
            ).reshape(-1, 3),
            added_tokens=added_tokens,
            too_new=_get_unsupported_unicode_ranges(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pretokenize = regex.compile(self._piece_pattern(texts), regex.VERSION1).findall
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        split_on_added_tokens = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        ).split

        piece_to_index = defaultdict(
            count(len(self.added_tokens)).__next__, zip(self.added_tokens, count())
        )
        piece_indices, text_offsets = array("i"), [0]
        for text in texts:
            for i, segment in enumerate(split_on_added_tokens(text.as_py())):
                piece_indices.extend(
                    map(
                        piece_to_index.__getitem__,
                        [segment] if i % 2 else pretokenize(segment, concurrent=False),
                    )
                )
            text_offsets.append(len(piece_indices))

        added_ids = pa.array(
            [[token_id] for token_id in self.added_tokens.values()],
            pa.list_(pa.int32()),
        )
        merged_ids = _PairIndex(
            self, list(piece_to_index)[len(added_ids) :]
        ).merge_all()
        ordered_ids = pa.concat_arrays([added_ids, merged_ids]).take(
            np.asarray(piece_indices)
        )
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(text_offsets), ordered_ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.tokens)), flat_ids, len(self.tokens)
        )
        offsets = np.append(
            0, ids.value_lengths().fill_null(0).to_numpy().cumsum()
        ).astype(np.int32)
        tokens = pa.ListArray.from_arrays(
            offsets, pa.array([*self.tokens, b""]).take(lookup_ids)
        )
        return pa.array(
            [
                data.as_py().decode(errors="replace")
                for data in pc.binary_join(tokens, b"")
            ],
            pa.string(),
        )

    def _piece_pattern(self, texts: pa.Array) -> str:
        """Return the pre-tokenization regex. Excluding ``too_new`` characters is slow, so do it only if any occur."""
        if (
            self.too_new
            and pc.any(pc.match_substring_regex(texts, f"[{self.too_new}]")).as_py()
        ):
            return regex.sub(
                r"\\p\{.\}",
                lambda match: f"[{match[0]}--[{self.too_new}]]",
                PRETOKENIZE_PATTERN,
            )
        return PRETOKENIZE_PATTERN


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column encoding each full text, without truncation, padding or extra tokens.

    Added tokens, such as the end-of-text marker, are recognised where they appear literally in the text. Null and empty
    texts produce an empty list. Rows are encoded independently, so duplicate rows produce duplicate results.
    """
    token_ids = frames.apply_per_slice(
        vocabulary.encode, "array<int>", frames.text_or_empty(), slice_bytes=BLOCK_BYTES
    )
    return docs_df.withColumn("token_ids", token_ids)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. A null or empty list produces an empty string."""
    return encoded_df.withColumn(
        "decoded", frames.apply_per_slice(vocabulary.decode, "string", col("token_ids"))
    )


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single UDF to avoid serializing the token ids back to Python."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        token_ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, vocabulary.decode(token_ids)], ["token_ids", "decoded"]
        )

    result_type = "struct<token_ids: array<int>, decoded: string>"
    result = frames.apply_per_slice(
        encode_and_decode, result_type, frames.text_or_empty(), slice_bytes=BLOCK_BYTES
    )
    return frames.with_struct_fields(docs_df, result)


class _PairIndex:
    """A linked list of the symbols in all pieces, with the start positions of mergeable pairs indexed by rank."""

    def __init__(self, vocabulary: Vocabulary, pieces: list[str]):
        self._merges = vocabulary.merges
        pair_keys = _pack_pair_keys(vocabulary.merges[:, 0], vocabulary.merges[:, 1])
        self._ranks = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[self._ranks], np.iinfo(np.int64).max)

        data = np.frombuffer(
            _SEPARATOR_BYTE.join([b"", *map(str.encode, pieces), b""]), np.uint8
        )
        self._symbols = np.where(
            data == ord(_SEPARATOR_BYTE), _GAP, vocabulary.byte_ids[data]
        )
        positions = np.arange(len(data), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._file(positions[:-1])

    def merge_all(self) -> pa.ListArray:
        """Apply merges in ascending rank order and return the token ids of each piece."""
        symbols = self._symbols
        next_positions = self._next
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            left, right, merged = self._merges[rank].tolist()
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[
                (symbols[positions] == left)
                & (symbols[next_positions[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = self._without_overlaps(np.unique(positions))
            right_positions = next_positions[positions]
            symbols[positions], symbols[right_positions] = merged, _MERGED_AWAY
            next_positions[positions] = successors = next_positions[right_positions]
            self._previous[successors] = positions
            self._file(np.concatenate([self._previous[positions], positions]))

        remaining = symbols[symbols != _MERGED_AWAY]
        separators = np.flatnonzero(remaining == _GAP)
        return pa.ListArray.from_arrays(
            (separators - np.arange(len(separators))).astype(np.int32),
            remaining[remaining != _GAP],
        )

    def _file(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that currently start at ``positions`` by their rank."""
        pair_keys = _pack_pair_keys(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        indices = self._pairs.searchsorted(pair_keys)
        is_mergeable = self._pairs[indices] == pair_keys
        entries = np.sort(
            self._ranks[indices[is_mergeable]] << 32 | positions[is_mergeable]
        )
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(positions)]), strict=True
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of identical symbols, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._next[positions[:-1]] == positions[1:]
        )
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _build_byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, else the next unused one from U+0100."""
    replacements = map(chr, count(0x100))
    return [
        char if char.isprintable() and char != " " else next(replacements)
        for char in map(chr, range(256))
    ]


def _get_unsupported_unicode_ranges() -> str:
    """Return the letters and digits that ``tokenizers`` does not recognise, as regex character class ranges.

    Only code points that are also unassigned in this Python version's Unicode database are checked.
    """
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    pretokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    code_points = np.array(
        [
            ord(c)
            for c in alphanumerics
            if unicodedata.category(c) == "Cn" and len(pretokenize(f"!{c}")) == 1
        ],
        int,
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs if len(run))


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")

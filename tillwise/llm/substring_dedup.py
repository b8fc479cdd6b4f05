"""Remove long repeated word sequences from a corpus, using difference-cover sampling to find them.

A difference cover modulo a period is a set of residues whose pairwise differences include every residue. For any two
copies of a passage, some offset smaller than the period shifts both start positions into the cover. It is therefore
enough to hash short *anchors* at those positions: every repeated window contains a repeated anchor. Repeated anchors
are then extended to full windows in every alignment, and a window is a duplicate if its 128-bit digest occurs more than
once. Occurrences are counted rather than joined pairwise, so the cost per word is independent of the number of copies.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillwise.llm import frames
from tillwise.llm.batches import iter_rows, pack_by_bucket, unpack_columns
from tillwise.llm.spans import SPANS_TYPE, complement_spans
from tillwise.session import get_shuffle_partitions

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

TEXT_BYTES_PER_BUCKET = 4 * 2**20
POSITIONS_PER_BLOCK = 2**19

# (row key, word positions, digests with one column per 64 bits)
PositionDigests = tuple[int, np.ndarray, np.ndarray]


def remove_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once, within or across documents.

    Words are compared exactly, ignoring the whitespace between them. Duplicates are detected on the original input, and
    all occurrences are removed, including the first. Returns every row with ``n_words``, ``n_removed``,
    ``removed_spans`` (merged, in word offsets) and ``text`` without the removed words and their trailing whitespace.
    A null text has no words and stays null. Each row is a separate document regardless of its id, so duplicate rows
    count as copies. Texts are never truncated.
    """
    if window < 1:
        raise ValueError("window must be positive")
    # A longer period needs fewer anchors, but they are shorter and so produce more false positives.
    period = max(
        period for period in DIFFERENCE_COVERS if period <= max(1, window * 3 // 5)
    )
    keyed_df, key = frames.with_row_key(docs)
    starts = frames.unique_column_name(docs, "starts")
    ends = frames.unique_column_name(docs, "ends")
    texts = keyed_df.select(key, frames.text_bytes().alias("text"))
    min_buckets = math.ceil(frames.total_bytes(texts, "text") / TEXT_BYTES_PER_BUCKET)
    n_buckets = max(min_buckets, get_shuffle_partitions(docs.sparkSession))

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[PositionDigests]:
        in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
        anchor_length = window - period + 1
        for row_key, text in iter_rows(batches, key, "text"):
            if len(words := text.split()) >= window:
                positions = np.flatnonzero(
                    in_cover[np.arange(len(words) - anchor_length + 1) % period]
                )
                yield row_key, positions, _hash_windows(
                    words, positions, anchor_length, xxhash.xxh3_64_digest
                )

    def hash_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[PositionDigests]:
        for row_key, text, span_starts, span_ends in iter_rows(
            batches, key, "text", starts, ends
        ):
            words = text.split()
            positions = np.concatenate(list(map(np.arange, span_starts, span_ends)))
            positions = positions[(positions >= 0) & (positions <= len(words) - window)]
            yield row_key, positions, _hash_windows(
                words, positions, window, xxhash.xxh3_128_digest
            )

    # Sort so that a retried task builds the same blocks. The sort-merge join does this for the second pass.
    anchor_spans = _find_repeated_spans(
        texts.sortWithinPartitions(key),
        hash_anchors,
        ["digest"],
        (1 - period, 1),
        n_buckets,
    )
    candidates = keyed_df.join(anchor_spans.toDF(key, starts, ends), key).withColumn(
        "text", frames.text_bytes()
    )
    # Keep the unused columns: Spark only reuses the shuffle of the texts if both joins read the same columns.
    names = (
        name if name in (key, "text", starts, ends) else f"other{n}"
        for n, name in enumerate(candidates.columns)
    )
    candidates = candidates.toDF(*names)
    removed_spans = _find_repeated_spans(
        candidates, hash_candidates, ["digest", "digest_rest"], (0, window), n_buckets
    )
    with_spans = keyed_df.join(removed_spans.toDF(key, starts, ends), key, "left")

    result_type = f"struct<text: string, n_words: bigint, n_removed: bigint, removed_spans: {SPANS_TYPE}>"
    text = when(col("text").isNotNull(), frames.text_bytes())
    result = frames.apply_per_document(_remove_spans, result_type, text, starts, ends)
    return frames.with_struct_fields(with_spans, result).drop(key, starts, ends)


def _hash_windows(
    words: list[bytes], positions: np.ndarray, length: int, hash_fn: Callable
) -> np.ndarray:
    padded_text = b" ".join([b"", *words, b""])
    space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == ord(" "))
    bounds = zip(
        space_offsets[positions].tolist(),
        space_offsets[positions + length].tolist(),
        strict=True,
    )
    digest_bytes = b"".join([hash_fn(padded_text[start:end]) for start, end in bounds])
    return np.frombuffer(digest_bytes, "<i8").reshape(len(positions), -1)


def _find_repeated_spans(
    texts: DataFrame,
    hash_positions: Callable,
    digest_cols: list[str],
    span_offsets: tuple[int, int],
    n_buckets: int,
) -> DataFrame:
    """Return each row's merged spans around the positions whose digest occurs more than once in the corpus.

    ``span_offsets`` gives the start and end of each span relative to its position.
    """

    def bucket_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_keys, positions, digests in _iter_blocks(hash_positions(batches)):
            # Only a digest's first occurrence in a block is compared across blocks. The rest are bucketed by row key.
            is_known_duplicate, is_copy = _find_duplicate_digests(digests)
            buckets = np.where(is_copy, _row_hash(row_keys), digests[0]) % n_buckets
            masked_digests = {
                name: np.where(is_copy, 0, part)
                for name, part in zip(digest_cols, digests, strict=True)
            }
            yield pack_by_bucket(
                buckets,
                row=row_keys,
                position=positions,
                settled=is_known_duplicate,
                **masked_digests,
            )

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        keys, positions, is_known_duplicate, *digests = unpack_columns(
            bucket, "row", "position", "settled", *digest_cols
        )
        mask = is_known_duplicate | _find_duplicate_digests(digests)[0]
        return pa.table(
            pack_by_bucket(
                _row_hash(keys[mask]) % n_buckets,
                row=keys[mask],
                position=positions[mask],
            )
        )

    def build_spans(bucket: pa.Table) -> pa.Table:
        return _merge_position_spans(
            *unpack_columns(bucket, "row", "position"), *span_offsets
        )

    base_schema = "bucket int, row array<bigint>, position array<int>"
    digest_schema = ", ".join(
        [
            base_schema,
            "settled array<boolean>",
            *(f"{name} array<bigint>" for name in digest_cols),
        ]
    )
    hits = (
        texts.mapInArrow(bucket_digests, digest_schema)
        .groupBy("bucket")
        .applyInArrow(find_duplicates, base_schema)
    )
    return (
        hits.groupBy("bucket")
        .applyInArrow(build_spans, "row bigint, starts array<int>, ends array<int>")
        .hint("merge")
    )


def _iter_blocks(
    documents: Iterable[PositionDigests],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    def concat_block(
        block: list[PositionDigests],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_keys, positions, digests = zip(*block, strict=True)
        repeated_keys = np.repeat(
            np.array(row_keys, np.int64), list(map(len, positions))
        )
        return (
            repeated_keys,
            np.concatenate(positions).astype(np.int32),
            np.concatenate(digests).T,
        )

    block, n_positions = [], 0
    for document in documents:
        block.append(document)
        n_positions += len(document[1])
        if n_positions >= POSITIONS_PER_BLOCK:
            yield concat_block(block)
            block, n_positions = [], 0
    if block:
        yield concat_block(block)


def _row_hash(row_keys: np.ndarray) -> np.ndarray:
    return (row_keys * 0x2545F4914F6CDD1D) >> 32


def _find_duplicate_digests(
    digests: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated digests, and all occurrences except the first."""
    order = np.lexsort(digests)
    equals_next = np.logical_and.reduce([np.diff(part[order]) == 0 for part in digests])
    has_later, has_earlier = np.zeros((2, len(order)), bool)
    has_later[order[:-1][equals_next]] = has_earlier[order[1:][equals_next]] = True
    return has_later | has_earlier, has_earlier


def _merge_position_spans(
    row_keys: np.ndarray, positions: np.ndarray, start_offset: int, end_offset: int
) -> pa.Table:
    order = np.lexsort((positions, row_keys))
    row_keys = row_keys[order]
    positions = positions[order]
    is_boundary = (row_keys[1:] != row_keys[:-1]) | (
        np.diff(positions) > end_offset - start_offset
    )
    is_start = np.append(True, is_boundary)
    is_end = np.append(is_boundary, True)
    unique_keys, first_indices = np.unique(row_keys[is_start], return_index=True)
    list_offsets = np.append(first_indices, is_start.sum()).astype(np.int32)
    return pa.table(
        {
            "row": unique_keys,
            "starts": pa.ListArray.from_arrays(
                list_offsets, positions[is_start] + start_offset
            ),
            "ends": pa.ListArray.from_arrays(
                list_offsets, positions[is_end] + end_offset
            ),
        }
    )


def _remove_spans(
    text: bytes | None, starts: list[int] | None, ends: list[int] | None
) -> tuple[bytes | None, int, int, list]:
    if text is None:
        return None, 0, 0, []
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    removed_spans = list(zip(starts or [], ends or [], strict=True))
    kept_spans = complement_spans(
        [(word_offsets[start], word_offsets[end]) for start, end in removed_spans],
        len(text),
    )
    n_removed = sum(end - start for start, end in removed_spans)
    return (
        b"".join(text[start:end] for start, end in kept_spans),
        len(word_offsets) - 1,
        n_removed,
        removed_spans,
    )

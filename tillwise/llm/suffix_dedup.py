"""Remove long repeated byte strings from a corpus using a distributed merge sort of its suffixes.

1. Each task sorts the sampled suffixes of its texts (see ``suffixes``) into runs and deduplicates them locally.
2. Runs are range-partitioned by shared splitters, front-coded and shuffled. Many ranges require several shuffles.
3. Each range is merged with a loser tree, which yields the longest common prefix (LCP) lengths used to find repeats.
4. A suffix group too large for one task is sorted again with denser anchors, which splits it into smaller groups.

Matching compares bytes rather than hashes, so the result is exact.
"""

import math
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    sequence,
    substring,
    when,
)

from tillwise.llm import frames
from tillwise.llm.batches import iter_rows, release_memory
from tillwise.llm.spans import SPANS_TYPE, complement_spans, merge_spans
from tillwise.llm.string_runs import (
    RunEntry,
    encode_front_coded,
    merge_runs,
    decode_front_coded,
    build_sorted_run,
)
from tillwise.llm.suffixes import SEPARATOR, Sampling, fragment_text
from tillwise.operators.dealing import group_round_robin
from tillwise.scratch import materialize
from tillwise.session import get_shuffle_partitions

WINDOWS_PER_CHUNK = 2**16
SAMPLES_PER_RANGE = 32
# Cap the size of the sample collected to the driver and the number of splitters sent to every task.
MAX_SAMPLES = 2**20
MAX_RANGES = 2**18

# Each shuffled row holds a front-coded run, a repeated span, or a fragment to sort again.
_MESSAGE_SCHEMA = (
    "task int, run array<binary>, row bigint, start int, end int, text binary"
)
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "run": pa.list_(pa.binary()),
        "row": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "text": pa.binary(),
    }
)


@dataclass(frozen=True)
class SortLimits:
    """Partitioning limits for the sort. They affect memory use and speed, but never the result."""

    run_bytes: int = 32 * 2**20
    fan_out: int = 512
    group_size: int = 2**15


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 400, limits: SortLimits = SortLimits()
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs elsewhere, in any document.

    Repeats are detected on the original input and all occurrences are removed. Matches never cross document
    boundaries. Returns every row with ``n_bytes``, ``removed_spans`` (maximal byte ranges), ``kept_bytes``, and
    ``text`` reduced to the characters that remain intact.

    A null text is treated as empty and stays null. Each row is a separate document regardless of its id, so duplicate
    rows count as repeats. Long texts are sorted in overlapping chunks.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    keyed_docs, key_col = frames.with_row_key(docs)
    spans_col = frames.unique_column_name(docs, "spans")
    texts = keyed_docs.select(
        col(key_col).alias("row"), frames.text_bytes().alias("text")
    )
    spans_by_row = find_repeated_spans(texts, min_length, limits).groupBy(
        col("row").alias(key_col)
    )
    joined = keyed_docs.join(
        spans_by_row.agg(collect_list(array("start", "end")).alias(spans_col)),
        key_col,
        "left",
    )

    result_col = frames.unique_column_name(docs, "cut")
    affected_text = when(col(spans_col).isNotNull(), frames.text_bytes())
    result_type = f"struct<spans: {SPANS_TYPE}, bytes: binary, text: string>"
    output_columns = {
        "text": coalesce(col(result_col)["text"], "text"),
        "n_bytes": octet_length(frames.text_bytes()).cast("bigint"),
        "removed_spans": coalesce(col(result_col)["spans"], array()),
        "kept_bytes": coalesce(col(result_col)["bytes"], frames.text_bytes()),
    }
    joined = joined.withColumn(
        result_col,
        frames.apply_per_document(_remove_spans, result_type, affected_text, spans_col),
    )
    return joined.withColumns(output_columns).drop(key_col, spans_col, result_col)


def find_repeated_spans(
    texts: DataFrame, min_length: int, limits: SortLimits = SortLimits()
) -> DataFrame:
    """Return spans (``row``, ``start``, ``end``) covering all repeats in the UTF-8 ``texts`` (``row``, ``text``)."""
    last_window_start = octet_length("text") - min_length
    chunks = (
        texts.filter(last_window_start >= 0)
        .withColumn(
            "start",
            explode(sequence(lit(0), last_window_start, lit(WINDOWS_PER_CHUNK))),
        )
        .withColumn(
            "text",
            substring("text", col("start") + 1, WINDOWS_PER_CHUNK + min_length - 1),
        )
    )
    spans = texts.select("row", lit(0).alias("start"), lit(0).alias("end")).limit(0)
    sampling = Sampling.sparsest(min_length)
    while n_windows := chunks.agg(F.sum(last_window_start + 1)).first()[0]:
        result = materialize(
            _Sort.plan(chunks, n_windows, sampling, limits)
            .run(chunks)
            .drop("task", "run")
        )
        spans = spans.unionByName(result.filter(col("text").isNull()).drop("text"))
        chunks = result.filter(col("text").isNotNull())
        sampling = sampling.denser()
    return spans


def _remove_spans(text: bytes | None, spans: list[list[int]] | None) -> tuple | None:
    if spans is None:
        return None
    removed_spans = merge_spans(spans)
    kept_parts = [
        text[start:end] for start, end in complement_spans(removed_spans, len(text))
    ]
    return (
        removed_spans,
        b"".join(kept_parts),
        "".join(part.decode(errors="ignore") for part in kept_parts),
    )


@dataclass(frozen=True)
class _Sort:
    """One distributed sort pass. ``plan`` and ``run`` build the job on the driver; the sorting runs on executors."""

    sampling: Sampling
    limits: SortLimits
    splitters: list[bytes]

    @classmethod
    def plan(
        cls, chunks: DataFrame, n_windows: int, sampling: Sampling, limits: SortLimits
    ) -> "_Sort":
        """Choose range splitters from a sample. They fall on group boundaries unless a group fills a whole range."""
        n_fragments = n_windows / sampling.windows_per_fragment
        n_ranges_by_size = math.ceil(
            (n_windows + n_fragments * sampling.length) / limits.run_bytes
        )
        n_ranges = min(
            max(n_ranges_by_size, get_shuffle_partitions(chunks.sparkSession)),
            MAX_RANGES,
        )
        n_samples = min(SAMPLES_PER_RANGE * n_ranges, MAX_SAMPLES)
        # Oversample the chunks and then downsample their keys, so that a few long chunks cannot dominate the sample.
        fraction = min(1.0, 32 * n_samples / n_fragments)
        downsample_factor = max(1, round(fraction * n_fragments / n_samples))

        def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys = (
                key
                for (text,) in iter_rows(batches, "text")
                for _, key in sampling.fragments(text)
            )
            sampled_keys = {
                key for key in keys if zlib.crc32(key) % downsample_factor == 0
            }
            yield pa.record_batch({"key": pa.array(sampled_keys, pa.binary())})

        sample_df = (
            chunks.select("text")
            .sample(fraction, seed=0)
            .mapInArrow(sample_keys, "key binary")
            .distinct()
        )
        sample = sorted(sample_df.limit(2 * n_samples).toArrow()["key"].to_pylist())
        step = max(len(sample) // n_ranges, n_samples // n_ranges // 2)
        boundaries = sample[step::step]
        core_len = sampling.core
        hot_cores = {
            a[:core_len]
            for a, b in pairwise(boundaries)
            if a[:core_len] == b[:core_len]
        }
        return cls(
            sampling,
            limits,
            [
                key if key[:core_len] in hot_cores else key[:core_len]
                for key in boundaries
            ],
        )

    def run(self, chunks: DataFrame) -> DataFrame:
        """Run the sort. Each shuffle divides ``width``, the number of ranges that a run spans, by the fan-out."""
        width = 1
        while width * self.limits.fan_out <= len(self.splitters):
            width *= self.limits.fan_out
        messages = self._first_runs(chunks, width)
        while width:
            width //= self.limits.fan_out
            messages = self._exchange(messages, width)
        return messages

    def _first_runs(self, chunks: DataFrame, width: int) -> DataFrame:
        def sort_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fragments = (
                (key, (row, start + offset))
                for row, start, text in iter_rows(batches, "row", "start", "text")
                for offset, key in self.sampling.fragments(text)
            )
            for first in fragments:
                yield from _to_batches(
                    self._sort_run(
                        chain([first], islice(fragments, self._run_entries)), width
                    )
                )
            release_memory()

        # A deterministic input order ensures that a retried task sends the same runs to the same partitions.
        return chunks.sortWithinPartitions("row", "start").mapInArrow(
            sort_partition, _MESSAGE_SCHEMA
        )

    def _sort_run(
        self, fragments: Iterable[tuple[bytes, tuple[int, int]]], width: int
    ) -> Iterator[dict]:
        location_by_key, duplicate_spans = {}, []
        for key, location in fragments:
            if (
                first_location := location_by_key.setdefault(key, location)
            ) is not location:
                duplicate_spans += _fragment_span(key, *first_location), _fragment_span(
                    key, *location
                )
        yield from self._run_messages(build_sorted_run(location_by_key), width)
        yield from self._span_messages(duplicate_spans)

    def _exchange(self, messages: DataFrame, width: int) -> DataFrame:
        """Shuffle and merge the runs, then split them every ``width`` ranges or, at width 0, emit the repeats."""

        def merge_task_runs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            runs, duplicate_spans = [], []
            for batch in batches:
                yield batch.filter(batch["run"].is_null()).cast(_MESSAGE_ARROW_SCHEMA)
                runs += batch["run"].drop_null().to_pylist()
            merged = _deduplicate_fragments(
                merge_runs([decode_front_coded(run) for run in sorted(runs)]),
                duplicate_spans,
            )
            if width:
                for run in batched(merged, 2 * self._run_entries):
                    yield from _to_batches(self._run_messages(run, width))
            else:
                yield from _to_batches(self._read_groups(merged))
            yield from _to_batches(self._span_messages(duplicate_spans))
            release_memory()

        return group_round_robin(
            messages, "task", col("task"), len(self.splitters) + 1
        ).applyInArrow(merge_task_runs, _MESSAGE_SCHEMA)

    def _read_groups(self, merged: Iterator[RunEntry]) -> Iterator[dict]:
        core_len = self.sampling.core
        max_group_size = self.limits.group_size
        split_cores = {key[:core_len] for key in self.splitters if len(key) > core_len}
        buffer: list[RunEntry] = []
        for core, entries in groupby(merged, lambda entry: entry[1][:core_len]):
            group = list(islice(entries, max_group_size + 1))
            if len(group) > max_group_size or core in split_cores:
                for _, key, row, offset in chain(group, entries):
                    yield {"row": row, "start": offset, "text": fragment_text(key)}
            elif len(group) > 1:
                buffer += group
            if len(buffer) >= max_group_size:
                yield from self._span_messages(self.sampling.repeats(buffer))
                buffer = []
        if buffer:
            yield from self._span_messages(self.sampling.repeats(buffer))

    def _run_messages(self, run: list[RunEntry], width: int) -> Iterator[dict]:
        """Split a run every ``width`` ranges and route each part, by hash, to one of the tasks for its ranges."""
        start = 0
        while start < len(run):
            first_range = bisect_right(self.splitters, run[start][1]) // width * width
            n_tasks = min(width, len(self.splitters) + 1 - first_range)
            is_last = first_range + width > len(self.splitters)
            end = (
                len(run)
                if is_last
                else bisect_left(
                    run, self.splitters[first_range + width - 1], key=itemgetter(1)
                )
            )
            encoded = encode_front_coded(run[start:end])
            yield {
                "task": first_range + zlib.crc32(encoded[0]) % n_tasks,
                "run": encoded,
            }
            start = end

    def _span_messages(self, spans: Iterable[tuple[int, int, int]]) -> Iterator[dict]:
        spans_by_row = defaultdict(list)
        for row, start, end in spans:
            spans_by_row[row].append((start, end))
        for row, row_spans in spans_by_row.items():
            for start, end in merge_spans(row_spans):
                yield {
                    "task": hash((row, start)) % (len(self.splitters) + 1),
                    "row": row,
                    "start": start,
                    "end": end,
                }

    @property
    def _run_entries(self) -> int:
        return math.ceil(
            self.limits.run_bytes
            / (self.sampling.length + self.sampling.windows_per_fragment)
        )


def _fragment_span(key: bytes, row: int, offset: int) -> tuple[int, int, int]:
    return row, offset, offset + len(key) - len(SEPARATOR)


def _deduplicate_fragments(
    merged: Iterator[RunEntry], duplicate_spans: list[tuple[int, int, int]]
) -> Iterator[RunEntry]:
    """Yield each distinct fragment once. For duplicates, append every occurrence's span to ``duplicate_spans``."""
    previous = None
    for entry in merged:
        if entry[0] == len(entry[1]):
            duplicate_spans += _fragment_span(*previous[1:]), _fragment_span(*entry[1:])
        else:
            previous = entry
            yield entry


def _to_batches(messages: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(batch), _MESSAGE_ARROW_SCHEMA)
        for batch in batched(messages, 1024)
    )

"""Mix data sources using weights that vary over training. Implemented entirely with built-in Spark SQL functions.

A *schedule* is an array of two or more weights, evenly spaced from the start to the end of training and linearly
interpolated. Its integral sets the source's share of the mix, and its cumulative integral is the source's demand for
words over time. Each source repeats its documents in the same pseudo-random order every epoch. The training position
of a document copy is the time at which cumulative demand equals the number of words before that copy's midpoint.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillwise.llm import frames
from tillwise.operators.joins import lookup, with_join_hint
from tillwise.operators.ranking import with_row_index, with_prefix_sum
from tillwise.scratch import materialize

# Maps a source's name and zero-based index (in code point order, nulls last) to its schedule.
ScheduleSelector = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Curriculum:
    """Mix settings: ``budget`` is a multiple of the corpus word count, and ``max_epochs`` caps passes per source."""

    schedules: ScheduleSelector
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 42


def named_schedules(
    schedules: Mapping[str | None, Sequence[float]], default: Sequence[float] = (0, 0)
) -> ScheduleSelector:
    """Return a selector that looks up schedules by source name. Unlisted sources are excluded by default."""

    def select_schedule(source: Column, _index: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), _schedule_literal(weights))
            for name, weights in schedules.items()
        )
        return coalesce(*cases, _schedule_literal(default))

    return select_schedule


def round_robin_schedules(*schedules: Sequence[float]) -> ScheduleSelector:
    """Return a selector that assigns schedules to sources in round-robin order."""
    return lambda _source, index: get(
        array(*map(_schedule_literal, schedules)), (index % len(schedules)).cast("int")
    )


def plan_mix(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Compute how often and when each document appears in training, without shuffling the text.

    Returns one row per input row, ordered by first use: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the
    source's ``target``, the words ``taken``, and the ``positions`` of its copies, from 0 (start of training) to 1 (end).
    A source's shortfall is redistributed to the other sources by weight. Documents are never split, so a source misses
    its target by at most half a document. Null is treated as a separate source. Null and empty texts have size 0 and
    are never selected. Each row counts as a document, even if its ID is null or duplicated.
    """
    plan_df = materialize(_build_mix_plan(*frames.with_row_key(docs), curriculum))
    return plan_df.orderBy(get("positions", 0).asc_nulls_last(), "doc_id", "row").drop(
        "row"
    )


def mix(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return the copies planned by ``plan_mix`` with their ``epoch`` and ``position``, range-sorted by position."""
    keyed_df, key_col = frames.with_row_key(docs)
    positions_col = frames.unique_column_name(docs, "positions")
    copy_col = frames.unique_column_name(docs, "copy")
    plan_df = _build_mix_plan(keyed_df, key_col, curriculum).filter(col("taken") > 0)
    selected_df = keyed_df.join(
        materialize(plan_df.select("row", "positions"))
        .toDF(key_col, positions_col)
        .hint("merge"),
        key_col,
    )
    epoch_positions = transform(
        positions_col,
        lambda position, epoch: struct(
            epoch.alias("epoch"), position.alias("position")
        ),
    )
    copies_df = frames.with_struct_fields(
        selected_df.withColumn(copy_col, explode(epoch_positions)), col(copy_col)
    )
    return copies_df.drop(key_col, positions_col, copy_col).orderBy(
        "position", "source"
    )


def with_training_order(saved_mix: DataFrame) -> DataFrame:
    """Add ``training_order``, a zero-based row index in write order, to a mix read back from Parquet.

    Spark orders input files by size rather than name, so downstream steps would otherwise lose the curriculum order.
    Only the per-file row counts are sorted. Rows not read directly from Parquet files get null.
    """
    try:
        metadata = saved_mix.metadataColumn("_metadata")
        locations_df = saved_mix.select(
            metadata["file_path"].alias("path"), metadata["row_index"].alias("index")
        )
    except AnalysisException:
        return saved_mix.withColumn("training_order", lit(None).cast("bigint"))
    part_number = regexp_extract("path", r"/part-(\d+)[^/]*$", 1).try_cast("bigint")
    files_df = materialize(
        locations_df.groupBy("path")
        .agg((F.max("index") + 1).alias("n_rows"))
        .withColumn("part", part_number)
    )
    file_col = frames.unique_column_name(saved_mix, "file")
    offset_col = frames.unique_column_name(saved_mix, "start")
    offsets_df = with_prefix_sum(
        files_df, col("n_rows"), "start", ["part", "path"]
    ).select(xxhash64("path"), "start")
    indexed_df = saved_mix.withColumns(
        {
            file_col: xxhash64(metadata["file_path"]),
            "training_order": metadata["row_index"],
        }
    )
    joined_df = indexed_df.join(
        with_join_hint(materialize(offsets_df.toDF(file_col, offset_col))),
        file_col,
        "left",
    )
    return joined_df.withColumn(
        "training_order", col(offset_col) + col("training_order")
    ).drop(file_col, offset_col)


def _build_mix_plan(
    keyed_df: DataFrame, key_col: str, curriculum: Curriculum
) -> DataFrame:
    if curriculum.budget < 0 or curriculum.max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative")
    text = frames.text_or_empty()
    source = col("source").cast("string")
    sizes_df = materialize(
        keyed_df.select(
            col(key_col).alias("row"),
            "doc_id",
            "source",
            # Non-null join key that sorts the null source last.
            coalesce(concat(lit("0"), source), lit("1")).alias("source_key"),
            regexp_count(text, lit(frames.WORD_PATTERN)).cast("bigint").alias("size"),
            xxhash64(lit(curriculum.seed), "doc_id", text).alias("draw"),
        )
    )
    offsets_df = with_prefix_sum(
        sizes_df, col("size"), "words_before", ["draw", "row"], by=["source_key"]
    )
    joined_df = lookup(
        offsets_df,
        _compute_source_targets(sizes_df, curriculum),
        ["source_key"],
        facts_per_key="n_rows",
    )

    size = col("size")
    source_size = col("source_size")
    target = col("target")
    midpoint = col("words_before") + size / 2
    n_copies = when(
        (size > 0) & (midpoint < target), ceil((target - midpoint) / source_size)
    ).otherwise(0)
    schedule = col("schedule")
    demand = col("demand")
    positions = transform(
        array_repeat(midpoint, n_copies.cast("int")),
        lambda offset, epoch: _invert_cumulative_demand(
            (offset + epoch * source_size) / target, schedule, demand
        ),
    )
    words_taken = (size * n_copies).alias("taken")
    return joined_df.select(
        "row",
        "doc_id",
        "source",
        size,
        source_size,
        target,
        words_taken,
        positions.alias("positions"),
    )


def _compute_source_targets(sizes_df: DataFrame, curriculum: Curriculum) -> DataFrame:
    totals_df = sizes_df.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    sources_df = materialize(
        with_row_index(totals_df, "number", ["source_key"])
        .withColumn("schedule", curriculum.schedules(col("source"), col("number")))
        .withColumn("demand", _cumulative_integral(col("schedule")))
    )
    weight = element_at("demand", -1)
    max_words = col("source_size") * float(curriculum.max_epochs)

    # Water-filling: increase the words per unit of weight until no additional source hits its cap.
    rate = 0.0
    while True:
        is_capped = max_words <= weight * rate
        remaining_budget = F.sum("source_size") * float(curriculum.budget) - F.sum(
            when(is_capped, max_words).otherwise(0.0)
        )
        next_rate = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            break
        rate = next_rate
    target = least(max_words, weight * rate).alias("target")
    return sources_df.select(
        "source_key", "source_size", "n_rows", "schedule", "demand", target
    )


def _schedule_literal(weights: Sequence[float]) -> Column:
    if len(weights) < 2 or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError(
            "A schedule needs two or more finite weights that are not negative"
        )
    return array(*(lit(float(weight)) for weight in weights))


def _cumulative_integral(schedule: Column) -> Column:
    """Return the cumulative integral of a schedule at each of its points, using the trapezoidal rule."""
    n_steps = F.size(schedule) - 1

    def add_step(areas: Column, step: Column) -> Column:
        return array_append(
            areas,
            get(areas, step) + (get(schedule, step) + get(schedule, step + 1)) / 2,
        )

    areas = aggregate(sequence(lit(0), n_steps - 1), array(lit(0.0)), add_step)
    return transform(areas, lambda area: area / n_steps)


def _invert_cumulative_demand(
    fraction: Column, schedule: Column, demand: Column
) -> Column:
    """Return the time at which demand reaches ``fraction`` of its total. Demand is quadratic in time within a step."""
    n_steps = F.size(schedule) - 1
    target_area = fraction * element_at(demand, -1)

    def solve_for_time(step: Column) -> Column:
        start_weight = get(schedule, step)
        remaining_area = (target_area - get(demand, step)) * n_steps
        slope = get(schedule, step + 1) - start_weight
        weight_at_target = sqrt(
            greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
        )
        return (step + 2 * remaining_area / (start_weight + weight_at_target)) / n_steps

    return aggregate(
        demand,
        lit(-1),
        lambda step, area: step + (area < target_area).cast("int"),
        solve_for_time,
    )

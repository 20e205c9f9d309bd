"""Mix data sources according to a time-varying curriculum, using only built-in Spark functions.

Training progress runs from 0 to 1, and each source has a piecewise linear weight schedule over that range. The total
area under the schedule sets the source's share of the budget, and the cumulative area gives its token demand at each
point. A source's documents are read in a seeded random order, repeated each epoch, and each document is positioned
where cumulative demand reaches its token offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from clickloom.llm.frames import column, columns_except, clean_text, unique_column_name
from clickloom.runtime import materialize

BUCKET_BITS = 12
# Wrap the source in a struct to make the join key null-safe.
_BUCKET_SCHEMA = "struct<origin: struct<source: string>, number: bigint>"


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(clean_text(text_col), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def schedule(knots: Sequence[tuple[float, float]]) -> Column:
    """Build a piecewise linear schedule from ``(progress, weight)`` knots. Two knots at the same progress form a step."""
    times = [time for time, _ in knots]
    if (
        len(knots) < 2
        or times != sorted(times)
        or times[0] < 0
        or times[-1] > 1
        or any(w < 0 for _, w in knots)
    ):
        raise ValueError(
            "A schedule needs two knots or more, in order within 0..1, and no negative weight."
        )
    pairs = [struct(lit(float(time)), lit(float(weight))) for time, weight in knots]
    return array(*pairs).cast("array<struct<time: double, weight: double>>")


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the ``positions`` (0..1) at which a row is sampled.

    ``schedules`` has ``source`` and ``schedule`` columns. The budget is ``budget_share`` of the total size, allocated
    in proportion to the area under each schedule. Targets are capped at ``max_epochs`` times the source's size, and
    the excess is redistributed to the other sources. Documents are never split, so a source misses its target by at
    most half of its longest document.

    Null is treated as a regular source. A source without a schedule gets no budget, and one with several uses the
    maximum. Documents with a null or zero size are never sampled. Duplicate rows and null ids are counted separately.
    The result is deterministic, empty input gives empty output, and existing columns with the output names are
    overwritten.
    """
    doc_info_col, bucket_col, midpoint_col, allocation_col = (
        unique_column_name(docs, prefix)
        for prefix in ("placing", "lane", "middle", "supply")
    )
    size = greatest(size.cast("long"), lit(0))
    sort_hash = xxhash64(column(id_col), size, lit(seed))
    # Bucket each source by the leading hash bits, so that no window partition holds all of a large source.
    bucket_key = struct(
        struct(column(source_col)), shiftright(sort_hash, 64 - BUCKET_BITS)
    ).cast(_BUCKET_SCHEMA)
    bucketed_df = docs.withColumns(
        {
            doc_info_col: struct(size.alias("size"), sort_hash.alias("draw")),
            bucket_col: bucket_key,
        }
    )

    bucket_sizes_df = bucketed_df.groupBy(col(bucket_col).alias("lane")).agg(
        F.sum(col(doc_info_col)["size"]).alias("size")
    )
    buckets_df = materialize(bucket_sizes_df, "mix-lanes").withColumn(
        "origin", col("lane.origin")
    )
    bucket_offset = F.sum("size").over(
        Window.partitionBy("origin").orderBy("lane.number")
    ) - col("size")
    targets_df = _compute_source_targets(
        buckets_df, schedules, budget_share, max_epochs
    )
    allocations_df = buckets_df.withColumn("earlier", bucket_offset).join(
        targets_df, "origin"
    )

    size, allocation = col(doc_info_col)["size"], col(allocation_col)
    cumulative_window = (
        Window.partitionBy(bucket_col)
        .orderBy(col(doc_info_col)["draw"])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoints_df = bucketed_df.withColumn(
        midpoint_col, F.sum(size).over(cumulative_window) - size / 2
    )
    joined_df = midpoints_df.join(
        allocations_df.select(
            col("lane").alias(bucket_col), struct("*").alias(allocation_col)
        ),
        bucket_col,
    )
    first_epoch_offset = allocation.earlier + col(midpoint_col)
    offsets = transform(
        lit(list(range(max_epochs))),
        lambda epoch: epoch * allocation.source_size + first_epoch_offset,
    )
    sampled_offsets = F.filter(
        offsets, lambda offset: (offset < allocation.target) & (size > 0)
    )
    new_columns = {
        "size": size,
        "source_size": allocation.source_size,
        "target": allocation.target,
        "positions": transform(
            sampled_offsets,
            lambda offset: _invert_cumulative_area(
                allocation.pieces, offset / allocation.target * allocation.area
            ),
        ),
    }
    return joined_df.select(
        *columns_except(docs, new_columns),
        *[value.alias(name) for name, value in new_columns.items()]
    )


def order_mix(plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Explode a ``plan_mix`` result into one row per sample, with ``epoch`` and ``position``, globally sorted by position."""
    passthrough_columns = columns_except(plan, ["positions", "epoch", "position"])
    return plan.select(
        *passthrough_columns, posexplode("positions").alias("epoch", "position")
    ).orderBy("position", column(id_col))


def _compute_source_targets(
    buckets: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, schedule segments, total schedule area and target size."""
    source_key = expr("struct(string(source) AS source) AS origin")
    deduplicated_df = schedules.groupBy(source_key).agg(
        F.max("schedule").alias("knots")
    )
    segments_df = deduplicated_df.select(
        "origin", _schedule_segments(col("knots")).alias("pieces")
    )
    sizes_df = buckets.groupBy("origin").agg(F.sum("size").alias("source_size"))
    area = expr("coalesce(array_max(pieces.area_through), 0D)")
    sources_df = materialize(
        sizes_df.join(segments_df, "origin", "left").withColumn("area", area),
        "mix-sources",
    )

    # Water-filling: each iteration caps the sources at capacity and raises the rate (tokens per unit area) for the rest.
    capacity = col("source_size") * max_epochs
    rate = 0.0
    while True:
        is_capped = (col("area") > 0) & (capacity <= col("area") * rate)
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        uncapped_area = F.sum(
            when(~is_capped, col("area").cast("decimal(38, 18)"))
        ).cast("double")
        next_rate = sources_df.select(
            try_divide(remaining_budget, uncapped_area)
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return sources_df.withColumn(
                "target", least(col("area") * rate, capacity.cast("double"))
            )
        rate = next_rate


def _schedule_segments(knots: Column) -> Column:
    """Return the linear segments between knots, each with the cumulative area at its start and end."""

    def append_segment(segments: Column, index: Column) -> Column:
        start, end = knots[index], knots[index + 1]
        area_before = coalesce(try_element_at(segments, lit(-1)).area_through, lit(0.0))
        slope = try_divide(end.weight - start.weight, end.time - start.time)
        area_through = (
            area_before + (end.time - start.time) * (start.weight + end.weight) / 2
        )
        return concat(
            segments,
            array(
                struct(start.time, start.weight, slope, area_before, area_through)
            ).cast(segments_schema),
        )

    segments_schema = "array<struct<time: double, weight: double, slope: double, area_before: double, area_through: double>>"
    return aggregate(
        sequence(lit(0), F.size(knots) - 2),
        array().cast(segments_schema),
        append_segment,
    )


def _invert_cumulative_area(segments: Column, area: Column) -> Column:
    """Return the progress at which the cumulative area reaches ``area``, using a quadratic formula safe for zero slope."""
    segment = get(
        F.filter(segments, lambda candidate: candidate.area_through >= area), 0
    )
    remaining_area = area - segment.area_before
    final_weight = sqrt(
        greatest(
            segment.weight * segment.weight + 2 * segment.slope * remaining_area,
            lit(0.0),
        )
    )
    return segment.time + 2 * remaining_area / (segment.weight + final_weight)

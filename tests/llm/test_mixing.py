"""Tests for curriculum mixing against hand-calculated targets and schedule integrals."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from clickloom.llm.mixing import order_mix, plan_mix, schedule, word_count
from clickloom.llm.queries import curriculum_mix, assign_round_robin_schedules
from tests.llm.corpora import (
    create_partitioned_df,
    preserves_input_columns,
    make_edge_case_rows,
    get_physical_plan,
    uses_python_workers,
    read_sample_rows,
    with_conflicting_columns,
)

TOKEN_COUNTS_SCHEMA = "doc_id bigint, source string, tokens bigint"
CONSTANT_SCHEDULE = [(0, 1), (1, 1)]


def create_schedules_df(spark, **knots_by_source):
    entries = [
        struct(lit(source).alias("source"), schedule(knots).alias("schedule"))
        for source, knots in knots_by_source.items()
    ]
    return spark.range(1).select(inline(array(*entries)))


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 400, "d": 490}
    docs_df = create_partitioned_df(
        spark,
        [(n, source, 1) for source, size in sizes.items() for n in range(size)],
        TOKEN_COUNTS_SCHEMA,
    )
    schedules_df = create_schedules_df(
        spark,
        a=[(0, 5), (1, 5)],
        b=[(0, 4), (1, 0)],
        c=CONSTANT_SCHEDULE,
        d=CONSTANT_SCHEDULE,
    )
    plan_df = plan_mix(docs_df, schedules_df, col("tokens"))
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum(F.size("positions")), F.max(F.size("positions"))
    )
    assert sorted(map(tuple, totals_df.collect())) == [
        ("a", 10, 30, 30, 3),
        ("b", 100, 300, 300, 3),
        ("c", 400, 335, 335, 1),
        ("d", 490, 335, 335, 1),
    ]


def test_cumulative_token_counts_match_schedule_integrals(spark):
    docs_df = create_partitioned_df(
        spark,
        [(n, ("rising", "steady", "late")[n % 3], 10) for n in range(3000)],
        TOKEN_COUNTS_SCHEMA,
    )
    schedules_df = create_schedules_df(
        spark,
        rising=[(0, 0), (1, 2)],
        steady=CONSTANT_SCHEDULE,
        late=[(0, 0), (0.5, 0), (0.5, 2), (1, 2)],
    )
    ordered_df = order_mix(
        plan_mix(docs_df, schedules_df, col("tokens"), budget_share=2)
    )
    assert "rangepartitioning" in get_physical_plan(
        ordered_df
    ) and not uses_python_workers(ordered_df)
    rows = ordered_df.collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    for progress in (0.1, 0.5, 0.8, 1):
        for source, fraction in {
            "rising": progress**2,
            "steady": progress,
            "late": max(2 * progress - 1, 0),
        }.items():
            cumulative_tokens = sum(
                row.size
                for row in rows
                if row.source == source and row.position <= progress
            )
            assert cumulative_tokens == pytest.approx(20_000 * fraction, abs=5)
    assert [row.epoch for row in rows if row.source == "steady"] == [0] * 1000 + [
        1
    ] * 1000


def test_plan_is_deterministic_across_partition_counts(spark):
    rows = [(n, "ab"[n % 2], n % 17) for n in range(300)]
    schedules_df = create_schedules_df(spark, a=[(0, 3), (1, 1)], b=CONSTANT_SCHEDULE)
    first, second = (
        sorted(
            plan_mix(
                create_partitioned_df(spark, rows, TOKEN_COUNTS_SCHEMA, n),
                schedules_df,
                col("tokens"),
            ).collect()
        )
        for n in (1, 7)
    )
    assert first == second


def test_handles_edge_case_rows_and_empty_tables(spark):
    schema = "doc_id bigint, text string, source string"
    docs_df = create_partitioned_df(
        spark,
        [(*row, "Z" if row[0] == 904 else None) for row in make_edge_case_rows()]
        + [(1, "", "a")],
        schema,
    )
    plan_df = plan_mix(
        with_conflicting_columns(docs_df, "SIZE", "target", "positions"),
        assign_round_robin_schedules(docs_df),
        word_count(),
    )
    rows = plan_df.collect()
    assert len(rows) == len(make_edge_case_rows()) + 1 and preserves_input_columns(rows)
    assert {row.source: (row.source_size, round(row.target)) for row in rows} == {
        "Z": (120_000, 120_452 - 1356),
        "a": (0, 0),
        None: (452, 1356),
    }
    assert all(
        len(row.positions) == 3 * (row.size > 0) for row in rows if row.source != "Z"
    )
    assert (
        order_mix(
            plan_mix(
                docs_df,
                create_schedules_df(spark, other=CONSTANT_SCHEDULE),
                word_count(),
            )
        ).count()
        == 0
    )
    empty_df = create_partitioned_df(spark, [], schema)
    assert (
        plan_mix(empty_df, assign_round_robin_schedules(empty_df), word_count()).count()
        == 0
    )


@pytest.mark.parametrize(
    "knots", [[(0, 1)], [(1, 1), (0, 1)], [(0, -1), (1, 1)], [(0, 1), (2, 1)]]
)
def test_rejects_invalid_schedules(knots):
    with pytest.raises(ValueError):
        schedule(knots)


def test_curriculum_mix_meets_source_targets_within_tolerance(spark, medium_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_sample_rows(medium_dir, "documents")
    }
    rows_by_source = defaultdict(list)
    for row in curriculum_mix(spark, medium_dir).collect():
        assert (
            row.size == len(docs_by_id[row.doc_id]["text"].encode().split())
            and row.taken <= 3 * row.size
        )
        rows_by_source[docs_by_id[row.doc_id]["source"]].append(row)
    total_size = sum(row.size for rows in rows_by_source.values() for row in rows)
    weights = {
        source: (5, 2, 1)[index % 3]
        for index, source in enumerate(sorted(rows_by_source))
    }
    target_per_weight = max(
        rows[0].target / weights[source] for source, rows in rows_by_source.items()
    )
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        total_size
    )
    for source, rows in rows_by_source.items():
        assert rows[0].target == pytest.approx(
            min(target_per_weight * weights[source], 3 * sum(row.size for row in rows))
        )
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )

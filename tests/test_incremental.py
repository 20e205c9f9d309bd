"""Tests for incremental merges under batch replays, out-of-order delivery and interruptions."""

from datetime import datetime, timedelta

import pytest

from clickloom.jobs.incremental import (
    merge_profiles,
    read_upserted_features,
    upsert_features,
)
from clickloom.plans import inputs
from clickloom.runtime import create_small_df
from clickloom.sources.journal import Journal
from clickloom.sources.merged_table import MergedTable
from tests.builders import NOON, Stopped, impression, stop, make_table

THREE_DAYS_LATER = NOON + timedelta(days=3)


def create_amounts_df(spark, amounts_by_key):
    records = ({"key": key, "amount": amount} for key, amount in amounts_by_key.items())
    return create_small_df(spark, records, "key int, amount bigint")


def add_up(rows):
    return rows.groupBy("key").sum("amount").toDF("key", "amount")


@pytest.fixture
def ledger(spark, tmp_path):
    return MergedTable(spark, str(tmp_path), ["key"], add_up)


def test_merge_keeps_latest_record_per_key_and_compacts_runs(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), ["key"])
    table.merge(create_amounts_df(spark, {1: 1, 2: 2, 11: 11}), "first")
    for batch_id in [*range(12), 3]:
        table.merge(create_amounts_df(spark, {2: -batch_id, 3: 3}), batch_id)
    assert sorted(table.read().collect()) == [(1, 1), (2, -11), (3, 3), (11, 11)]
    assert table.read(
        matching=create_amounts_df(spark, {2: 0, 9: 0}).select("key")
    ).collect() == [(2, -11)]
    assert len(list(tmp_path.glob("run-*"))) <= 6


def test_single_row_upsert_does_not_rewrite_table(spark, medium_dir, tmp_path):
    impressions_df = inputs.load_table(spark, medium_dir, "impressions")
    upsert_features(impressions_df, 0, str(tmp_path))
    initial_sizes = {path: path.stat().st_size for path in tmp_path.rglob("*.parquet")}
    corrected = impression(
        impressions_df.first().impression_id,
        received_at=datetime(2100, 1, 1),
        region="corrected",
    )
    upsert_features(make_table(spark, "impressions", [corrected]), 1, str(tmp_path))
    bytes_written = sum(
        path.stat().st_size
        for path in tmp_path.rglob("*.parquet")
        if path not in initial_sizes
    )
    assert all(path.exists() for path in initial_sizes) and bytes_written < 0.02 * sum(
        initial_sizes.values()
    )
    stored_df = read_upserted_features(spark, str(tmp_path)).filter(
        f"impression_id = {corrected['impression_id']}"
    )
    assert [row.region for row in stored_df.collect()] == ["corrected"]


def test_journal_finds_recorded_steps_as_it_grows(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() is None
    for step in range(20):
        assert not journal.has(step)
        journal.record(step, {"square": step**2})
        assert (
            journal.latest() == {"step": step, "square": step**2}
            and journal.has(step)
            and journal.has(step // 2)
        )


def test_merge_is_atomic_and_retries_are_idempotent(spark, ledger, monkeypatch):
    ledger.merge(create_amounts_df(spark, {1: 1}), "day/1")
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(Journal, "record", stop)
        ledger.merge(create_amounts_df(spark, {1: 10, 20: 20}), "day/*")
    assert dict(ledger.read().collect()) == {1: 1}
    for _ in range(2):
        ledger.merge(create_amounts_df(spark, {1: 10, 20: 20}), "day/*")
    assert sorted(ledger.read().collect()) == [(1, 11), (20, 20)]


def test_compaction_preserves_totals(spark, ledger):
    for batch_id in range(7):
        ledger.merge(
            create_amounts_df(spark, dict.fromkeys(range(batch_id + 1), 1)), batch_id
        )
    assert sorted(ledger.read().collect()) == [(key, 7 - key) for key in range(7)]


def test_empty_first_batch_creates_empty_table(spark, ledger):
    with pytest.raises(FileNotFoundError):
        ledger.read()
    ledger.merge(create_amounts_df(spark, {}), 0)
    assert (ledger.read().columns, ledger.read().count()) == (["key", "amount"], 0)


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_upsert_ignores_stale_versions_even_when_latest_is_invalid(
    spark, tmp_path, order
):
    batches = [
        [
            impression(1),
            impression(2),
            impression(3, hour_of_day=99),
            impression(4),
            impression(4),
        ],
        [
            impression(1, clicked=1, received_at=THREE_DAYS_LATER),
            impression(2, user_id=None, received_at=THREE_DAYS_LATER),
            impression(3, received_at=THREE_DAYS_LATER),
        ],
    ]
    for batch_id, batch_index in enumerate(order):
        upsert_features(
            make_table(spark, "impressions", batches[batch_index]),
            batch_id,
            str(tmp_path),
        )
    stored_df = read_upserted_features(spark, str(tmp_path)).select(
        "impression_id", "clicked", "received_at"
    )
    assert sorted(stored_df.collect()) == [
        (1, 1, THREE_DAYS_LATER),
        (3, 0, THREE_DAYS_LATER),
        (4, 0, NOON),
    ]


def test_merge_profiles_accumulates_across_runs_and_skips_replayed_batches(
    spark, tmp_path
):
    monday_df = make_table(
        spark,
        "impressions",
        [impression(user_id=1, clicked=1), impression(user_id=2, clicked=1)],
    )
    tuesday_df = make_table(
        spark,
        "impressions",
        [impression(user_id=1)] * 2 + [impression(user_id=1, ad_category="news")],
    )
    merge_profiles(spark, {"monday": monday_df}, str(tmp_path))
    merged_df = merge_profiles(
        spark, {"tuesday": tuesday_df, "monday": monday_df}, str(tmp_path)
    )
    actual_df = merged_df.select(
        "user_id", "observed_ctr", "distinct_categories_seen", "engagement_percentile"
    )
    assert sorted(actual_df.collect()) == [(1, 0.25, 2, 1.0), (2, 1.0, 1, 0.0)]

"""Test load outputs, idempotency and recovery from a crash at any write."""

from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import explode, expr

from feedgate import orders
from feedgate.lakehouse.batches import LAYERS, BatchLayers
from feedgate.lakehouse.corrections import ReplayableQuarantine
from feedgate.lakehouse.full_load import append_to_bronze, load_to_gold
from feedgate.lakehouse.incremental import IncrementalOrderTables
from feedgate.lakehouse.publishing import Publisher
from feedgate.lakehouse.restatements import (
    RevalidatableOrderTables,
    ReversibleOrderTables,
)
from feedgate.lakehouse.snapshots import sync_export
from feedgate.operators.quarantine import REASONS_COLUMN
from feedgate.plans import feeds, revenue
from feedgate.sources.inputs import create_local_df
from tests.helpers import (
    collect_column,
    crash_before_committing,
    landed,
    get_physical_plan,
    raw,
    collect_rows,
    settings,
    get_plan_ancestors,
)


def read_output_table(spark, root, name):
    return spark.read.parquet(f"{root}/{name}")


def test_full_load_is_idempotent(spark, root):
    feed_df = landed(spark, {}, {}, {"currency": "CHF"})
    for _ in range(2):
        assert collect_rows(load_to_gold(feed_df, root)) == [
            (date(2025, 3, 3), "placed", 10.0, 1)
        ]
        assert collect_column(read_output_table(spark, root, "silver"), "row_id") == [2]
        assert collect_rows(
            read_output_table(spark, root, "quarantine"), "row_id", REASONS_COLUMN
        ) == [(3, ["currency_in_set"])]


@pytest.mark.parametrize("job", [revenue.gated_revenue, revenue.daily_revenue])
def test_mart_is_sorted_with_nulls_first(spark, hostile_dir, job):
    mart_df = job(spark, hostile_dir)
    assert [
        row[:2]
        for row in mart_df.collect()
        if row.order_date is None or row.order_date.year > 1582
    ] == [
        row
        for row in collect_rows(mart_df, "order_date", "status")
        if row[0] is None or row[0].year > 1582
    ]


def test_redelivery_overwrites_only_its_own_batch_in_every_layer(spark, root):
    layers = BatchLayers(spark, root)
    layers.load(
        landed(
            spark,
            *[
                {"batch_id": n} | overrides
                for n in (1, 2, 3)
                for overrides in [{}, {"status": "lost"}]
            ],
        )
    )
    unaffected_files = [layers.tables[layer].read([3]).inputFiles() for layer in LAYERS]
    for _ in range(2):
        layers.load(
            landed(spark, {"batch_id": 1}, {"batch_id": 2, "status": "lost"}), run=2
        )
        assert collect_rows(layers.summary()) == [
            (1, 1, 0, 1, 1, 10.0),
            (2, 1, 1, 0, 0, None),
            (3, 2, 1, 1, 1, 10.0),
        ]
    assert [
        layers.tables[layer].read([3]).inputFiles() for layer in LAYERS
    ] == unaffected_files
    parquet_batch_ids = [
        collect_column(read_output_table(spark, root, layer), "batch_id")
        for layer in LAYERS
    ]
    assert parquet_batch_ids == [[1, 2, 3, 3], [2, 3], [1, 3], [1, 3]]


@pytest.mark.parametrize("table", [*LAYERS, "ledger"])
def test_layered_load_resumes_from_storage_after_crash_at_any_write(spark, root, table):
    feed_df = landed(
        spark, {"batch_id": 1}, {"batch_id": 2}, {"batch_id": 2, "status": "lost"}
    )
    BatchLayers(spark, root).load(feed_df.filter("batch_id = 1"))
    with crash_before_committing(table):
        BatchLayers(spark, root).load(feed_df.filter("batch_id = 2"))
    restarted = BatchLayers(spark, root)
    assert [restarted.resume(feed_df, run) for run in (2, 3)] == [[2], []]
    assert collect_rows(restarted.progress()) == [
        (1, "complete", 1),
        (2, "complete", 2),
    ]
    assert collect_rows(restarted.summary()) == [
        (1, 1, 0, 1, 1, 10.0),
        (2, 2, 1, 1, 1, 10.0),
    ]


def test_publish_is_idempotent_and_skips_invalid_batches(spark, root):
    publisher = Publisher(spark, root)
    feed_df = landed(spark, {"batch_id": 1}, {"batch_id": 2}, {"batch_id": 2})
    for _ in range(2):
        publisher.publish(feed_df)
        assert collect_rows(publisher.report()) == [
            (1, 1, 0, "", 1),
            (2, 2, 1, "order_id_unique", 0),
        ]
    publisher.publish(landed(spark, {"batch_id": 1, "status": "lost"}))
    assert collect_rows(publisher.production.read(), "batch_id", "status") == [
        (1, "placed")
    ]


def test_late_and_repeated_loads_do_not_overwrite_newer_orders(spark, root):
    tables = IncrementalOrderTables(spark, root)
    newer_df = landed(
        spark, {"order_date": "2025-03-20", "status": "shipped"}, {"status": "lost"}
    )
    late_df = landed(spark, {"row_id": 3, "received_at": "2025-04-01"})
    for load_df, load_number in [(newer_df, 1), (late_df, 2), (newer_df, 1)]:
        tables.merge(load_df, load_number)
    assert collect_rows(tables.silver(), "status", "first_load", "last_load") == [
        ("shipped", 1, 1)
    ]
    assert (tables.versions.read().count(), tables.quarantine.read().count()) == (1, 1)


def test_small_merge_writes_only_upserts_without_shuffling_stored_orders(spark, root):
    def make_orders_df(ids_sql, **overrides):
        return landed(spark, overrides).withColumn(
            "order_id", explode(expr(f"CAST({ids_sql} AS array<string>)"))
        )

    IncrementalOrderTables(spark, root, buckets=5).merge(
        make_orders_df("sequence(1, 50000)"), 1
    )
    tables = IncrementalOrderTables(spark, root)
    updates_df = make_orders_df("sequence(49996, 50005)", order_date="2025-03-04")
    original_files = set(tables.versions.read().inputFiles())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scan_ancestors = get_plan_ancestors(
            get_physical_plan(tables.winners(updates_df, 2)), "Bucketed: true"
        )
    assert (
        "SortMergeJoin" in scan_ancestors
        and "Exchange" not in scan_ancestors + get_physical_plan(tables.silver())
    )
    tables.merge(updates_df, 2)
    assert original_files < set(tables.versions.read().inputFiles())
    assert (tables.versions.read([2]).count(), tables.silver().count()) == (10, 50_005)


@pytest.mark.parametrize(
    "stopped_at", ["silver_versions", "quarantine", "gold", "refreshed"]
)
def test_gold_refresh_rewrites_only_affected_date_partitions(spark, root, stopped_at):
    tables = IncrementalOrderTables(spark, root)
    unaffected_date = date(2025, 3, 4)
    initial_rows = [
        {"amount": "NaN"},
        {"order_id": "A-2"},
        {"order_id": "A-3", "order_date": None},
    ]
    tables.merge(
        landed(
            spark,
            *initial_rows,
            {"order_id": "A-4", "order_date": str(unaffected_date)},
        ),
        1,
    )
    tables.refresh_gold()
    unaffected_files = tables.gold.read([unaffected_date]).inputFiles()

    def apply_updates():
        overrides = {"order_date": "2025-03-12", "status": "shipped"}
        tables.merge(
            landed(
                spark, overrides, overrides | {"order_id": "A-3"}, {"status": "lost"}
            ),
            2,
        )
        tables.refresh_gold()

    with crash_before_committing(stopped_at):
        apply_updates()
    apply_updates()
    assert collect_rows(tables.gold.read()) == [
        (date(2025, 3, 3), "placed", 10.0, 1),
        (unaffected_date, "placed", 10.0, 1),
        (date(2025, 3, 12), "shipped", 20.0, 2),
    ]
    assert tables.gold.read([unaffected_date]).inputFiles() == unaffected_files
    assert tables.quarantine.read().count() == 1


def test_export_sync_is_idempotent_and_does_not_delete_quarantined_orders(spark, root):
    sync_export(
        raw(
            spark,
            *[{"order_id": name} for name in ["same", "update", "delete", "hold"]],
        ),
        root,
    )
    overrides_by_id = {
        "same": {},
        "update": {"amount": "3"},
        "insert": {},
        "hold": {"status": "lost"},
    }
    export_df = raw(
        spark,
        *[
            {"order_id": name} | overrides
            for name, overrides in overrides_by_id.items()
        ],
    )
    actions = collect_rows(sync_export(export_df, root), "order_id", "action")
    assert actions == [
        (name, name) for name in ["delete", "hold", "insert", "same", "update"]
    ]
    assert collect_column(sync_export(export_df, root), "action") == [
        "hold",
        "same",
        "same",
        "same",
    ]
    assert collect_column(
        read_output_table(spark, root, "orders"), "order_id"
    ) == sorted(overrides_by_id)


@pytest.mark.parametrize("stopped_at", ["last_replay", "clean", "quarantine"])
def test_corrected_row_is_released_from_quarantine_exactly_once(
    spark, root, stopped_at
):
    tables = ReplayableQuarantine(spark, root)
    tables.load(
        landed(
            spark,
            {},
            {"quantity": "-1", "amount": None},
            {"quantity": "0", "status": "lost"},
        )
    )
    fixes_df = create_local_df(
        spark,
        [(n, n, "quantity", "2", datetime(2025, 3, 4)) for n in (1, 2, 3)],
        feeds.FIXES_SCHEMA,
    )
    with crash_before_committing(stopped_at):
        tables.replay(fixes_df)
    tables.replay(fixes_df)
    assert collect_rows(tables.clean.read(), "row_id", "amount") == [
        (1, 10.0),
        (2, 5.0),
    ]
    assert collect_rows(tables.quarantine.read(), "row_id", REASONS_COLUMN) == [
        (3, ["status_in_set"])
    ]


def test_append_with_schema_evolution_does_not_rewrite_existing_files(spark, root):
    original_files = set(
        append_to_bronze(raw(spark, {}).drop("currency"), "first", root).inputFiles()
    )
    bronze_df = append_to_bronze(
        raw(spark, {}).select(*reversed(orders.FIELDS)), "second", root
    )
    assert original_files < set(bronze_df.inputFiles())
    assert collect_rows(bronze_df, "origin", "order_id", "currency") == [
        ("first", "A-1", None),
        ("second", "A-1", "EUR"),
    ]


@pytest.mark.parametrize("stopped_at", ["quarantine", "clean", "gold"])
def test_revalidation_moves_rows_between_clean_and_quarantine_exactly_once(
    spark, root, stopped_at
):
    tables = RevalidatableOrderTables(spark, root)
    future_row = {"order_date": "2025-03-04"}
    other_rows = [
        {"order_id": "B", "currency": "SEK"},
        {"order_id": "C", "order_date": None},
        future_row | {"status": "lost"},
    ]
    tables.load(landed(spark, {}, future_row, *other_rows))
    with crash_before_committing(stopped_at):
        tables.regate(orders.revised_rules())
    assert tables.regate(orders.revised_rules()).isEmpty()
    assert [
        collect_column(read_output_table(spark, root, name), "row_id")
        for name in ("clean", "silver")
    ] == [[1, 3], [1, 3]]
    assert collect_rows(
        read_output_table(spark, root, "quarantine"), "row_id", REASONS_COLUMN
    ) == [
        (2, ["order_date_not_future"]),
        (4, ["order_date_not_future"]),
        (5, ["status_in_set", "order_date_not_future"]),
    ]
    assert collect_rows(read_output_table(spark, root, "gold")) == [
        (date(2025, 3, 3), "placed", 20.0, 2)
    ]


def test_rollback_reverts_orders_only_for_batches_above_failure_threshold(spark, root):
    tables = ReversibleOrderTables(spark, root)
    invalid_row = {"status": "lost"}
    second_batch = [
        {"order_date": "2025-03-04", "amount": "NaN"},
        {"order_id": "B"},
        invalid_row,
    ]
    tables.load(
        landed(
            spark,
            {},
            {},
            {},
            invalid_row,
            *[{"batch_id": 2} | overrides for overrides in second_batch],
        )
    )
    with crash_before_committing("gold"):
        tables.roll_back(tables.untrustworthy(Fraction(1, 4)))
    assert tables.roll_back(tables.untrustworthy(Fraction(1, 4))).isEmpty()
    assert (
        collect_rows(read_output_table(spark, root, "rolled_back")),
        read_output_table(spark, root, "bronze").count(),
    ) == ([(2,)], 7)
    assert collect_column(read_output_table(spark, root, "silver"), "row_id") == [3]
    assert collect_rows(read_output_table(spark, root, "gold")) == [
        (date(2025, 3, 3), "placed", 10.0, 1)
    ]

from celltally import schemas
from celltally.operators.totals import hourly_totals
from celltally.plans.batch_layer import run_batch_layer
from celltally.storage.hour_folders import HourPartitionedTable
from celltally.storage.warehouse import Warehouse
from tests.support.rows import make_archive_df, collect_multiset, record, user, users
from tests.support.shuffles import count_shuffled


def test_totals_avoid_shuffling_at_user_antenna_app_grain():
    users_df = users(user("once"), user("twice"), user("twice"))
    rows = [
        record(
            "10:00",
            antenna or None,
            id=user_id,
            antenna_id=f"A{antenna}",
            app=f"app{app}",
        )
        for user_id in ("once", "twice", "unknown", None)
        for antenna in range(20)
        for app in range(20)
    ]
    warehouse = Warehouse.with_users(users_df, None)
    warehouse.archive().records.create(make_archive_df(*rows))
    with count_shuffled() as metrics:
        run_batch_layer(warehouse)
    totals_df = warehouse.database.read(warehouse.tables.hourly_totals)
    assert collect_multiset(totals_df) == collect_multiset(
        hourly_totals(make_archive_df(*rows), users_df)
    )
    assert metrics.rows < len(rows) / 4


def test_load_shuffles_only_rows_not_clustered_by_hour(spark, folder):
    rows = [record(f"{hour:02}:00", size) for hour in range(12) for size in range(100)]
    clustered, unclustered = (
        HourPartitionedTable(spark, f"{folder}/{n}", schemas.RECORD_SCHEMA)
        for n in range(2)
    )
    with count_shuffled() as metrics:
        clustered.load(make_archive_df(*rows))
    unclustered.load(make_archive_df(*rows).repartition(12))
    assert (
        collect_multiset(clustered.read())
        == collect_multiset(unclustered.read())
        == collect_multiset(row.filed() for row in rows)
    )
    assert metrics.rows < len(rows) / 4
    assert len(unclustered.read().inputFiles()) == 12

from itertools import permutations

import pytest
from py4j.protocol import Py4JJavaError

from celltally import schemas
from celltally.accounts.sync import apply_user_changes
from celltally.plans.provision import provision
from celltally.storage.database import Tables
from celltally.storage.hour_folders import HourPartition
from celltally.storage.jdbc_database import JdbcDatabase
from tests.support.rows import (
    at,
    collect_multiset,
    change,
    changes,
    make_df,
    collect_tuples,
    user,
    users,
)

TABLES = Tables()
PARTITIONED_ALERT_SCHEMA = (
    "email string, usage long, quota long, timestamp timestamp, year int, month int, day int, "
    "hour int"
)


@pytest.fixture
def derby(spark, derby_url) -> JdbcDatabase:
    database = JdbcDatabase(spark, derby_url, connections=4)
    database.create(TABLES.users)
    return database


def test_reprovisioning_preserves_rows_and_inserts_only_new_users(warehouse):
    total = (at("10:00"), "A", 1, "antenna_total_bytes")
    provision(warehouse, users(user("u1", 9), user("u1", 5), user(None)))
    warehouse.database.append(
        TABLES.live_totals, make_df(schemas.TOTAL_SCHEMA, [total])
    )
    provision(warehouse, users(user("u1", 1), user("u1 ", 2)))
    assert collect_multiset(warehouse.users()) == collect_multiset(
        [user("u1", 5), user("u1 ", 2)]
    )
    assert collect_tuples(warehouse.database.read(TABLES.live_totals)) == [total]


def test_null_key_is_inserted_once(database):
    first = (at("10:00"), None, 1, "app")
    second = (at("10:05"), None, 2, "app")
    database.create(TABLES.live_totals)
    for rows in ([first], [first, second], []):
        database.insert_missing(TABLES.live_totals, make_df(schemas.TOTAL_SCHEMA, rows))
    assert collect_multiset(database.read(TABLES.live_totals)) == collect_multiset(
        [first, second]
    )


def test_replace_hours_preserves_identical_rows_in_other_partitions(database):
    hour_8 = HourPartition.of(at("08:00"))
    hour_10 = HourPartition.of(at("10:00"))
    alert = (None, 9, 5, at("08:00"))

    def replace_and_count(hour: HourPartition, num_copies: int) -> int:
        database.replace_hours(
            TABLES.alerts,
            make_df(PARTITIONED_ALERT_SCHEMA, [alert + hour] * num_copies),
            [hour],
        )
        return database.read(TABLES.alerts).count()

    database.create(TABLES.alerts)
    assert replace_and_count(hour_8, 2) == 2
    assert replace_and_count(hour_10, 3) == 5
    assert replace_and_count(hour_8, 1) == 4
    assert collect_tuples(database.read_hours(TABLES.alerts, [hour_8])) == [
        alert + hour_8
    ]
    assert replace_and_count(hour_10, 0) == 1


def test_apply_user_changes_handles_out_of_order_and_duplicate_batches(warehouse):
    provision(warehouse, users(user("kept", 1), user("gone", 1), user("gone ", 1)))
    newer_df = changes(
        change(1, "12:00", "gone", op="delete"), change(2, "12:00", "new", 7)
    )
    older_df = changes(change(3, "11:00", "gone", 5), change(4, "11:00", "new", 6))
    for batch_df in (newer_df, older_df, older_df):
        apply_user_changes(warehouse, batch_df)
    assert collect_multiset(warehouse.users()) == collect_multiset(
        [user("kept", 1), user("gone ", 1), user("new", 7)]
    )


def test_create_adds_timestamp_index_once(spark, derby):
    for _ in range(2):
        derby.create(TABLES.live_totals)
    indexes_df = spark.read.jdbc(
        derby.url, "(SELECT CONGLOMERATENAME FROM SYS.SYSCONGLOMERATES) c"
    )
    assert collect_tuples(indexes_df).count(("BYTES_BY_TIME",)) == 1


def test_parallel_read_returns_all_ids(derby):
    ids = [
        None,
        "",
        " ",
        "Z",
        "é",
        *("".join(pair) for pair in permutations("048cf", 2)),
    ]
    derby.append(TABLES.users, users(*map(user, ids)))
    assert collect_multiset(derby.read(TABLES.users)) == collect_multiset(
        map(user, ids)
    )


def test_task_retry_after_commit_does_not_duplicate_rows(derby, monkeypatch):
    original_load = derby._load
    monkeypatch.setattr(
        derby, "_load", lambda *args: [original_load(*args) for _ in range(2)]
    )
    rows = [user("u1"), user("u1"), user("u2")]
    derby.append(TABLES.users, users(*rows))
    assert collect_multiset(derby.read(TABLES.users)) == collect_multiset(rows)


def test_failed_upsert_rolls_back_and_drops_staging_table(spark, derby, monkeypatch):
    derby.append(TABLES.users, users(user("u1", 1)))
    monkeypatch.setattr(derby, "_insert", lambda *_: "INSERT INTO nowhere VALUES (1)")
    with pytest.raises(Py4JJavaError):
        derby.upsert(TABLES.users, users(user("u1", 2)))
    assert collect_tuples(derby.read(TABLES.users)) == [user("u1", 1)]
    tables_df = spark.read.jdbc(derby.url, "SYS.SYSTABLES").filter("TABLETYPE = 'T'")
    assert collect_tuples(tables_df, "TABLENAME") == [("USER_METADATA",)]

import pytest

from celltally.session import session_settings
from celltally.storage.warehouse import Warehouse
from celltally.streaming.speed_layer import run_speed_layer
from tests.support.plans import NO_BROADCASTS
from tests.support.rows import collect_multiset, record, user, users
from tests.support.shuffles import count_shuffled


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS], ids=["broadcast", "shuffled"])
def test_user_table_is_scanned_once_across_micro_batches(spark, topic, settings):
    user_rows = [*(user(f"u{n}") for n in range(1000)), user("u2"), user(None)]
    warehouse = Warehouse.with_users(users(*user_rows))
    topic.deliver(
        *[record("10:00", 1)] * 10,
        record("10:01", 100, id="u2", app=None),
        record("10:02", None, id="u3"),
        record("10:03", id=None),
        record("10:04", id="stranger"),
        record(None),
        record("10:30"),
    )
    with session_settings(spark, settings), count_shuffled() as metrics:
        run_speed_layer(topic.stream, warehouse)
    totals_df = warehouse.database.read(warehouse.tables.live_totals)
    assert collect_multiset(totals_df, "id", "value") == collect_multiset(
        [("A", 210), ("u1", 10), ("u2", 200), ("u3", None), ("chat", 10), (None, 200)]
    )
    assert metrics.input_rows // len(user_rows) == 1

from itertools import accumulate
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from celltally.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    join_lookup,
)
from celltally.operators.ordered import GlobalOrder, SlicedOrder
from celltally.operators.parsing import parse_messages
from celltally.session import session_settings
from celltally.storage.workspace import materialize, scratch_space, shared_folder
from celltally.streaming.job import append_job
from tests.support.plans import NO_BROADCASTS, explain_plan
from tests.support.rows import collect_multiset, make_df, record, collect_tuples


def test_broadcast_size_check_accounts_for_string_length(spark):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert fits_broadcast(make_df("id string", [("short",), (None,)]))
        assert not fits_broadcast(make_df("id string", [("long" * 300,)]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 50 + [None] * 20 + ["cold", "unknown"]
    facts_df = make_df("id string, size long", [(key, 1) for key in keys]).repartition(
        5
    )
    lookup_df = make_df(
        "id string, quota long", [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)]
    )
    with session_settings(spark, NO_BROADCASTS):
        assert collect_multiset(
            join_lookup(facts_df, lookup_df, how=how)
        ) == collect_multiset(facts_df.join(lookup_df, "id", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    num_rows = 60_000
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    facts_df = spark.range(num_rows, numPartitions=24).select(skewed_key.alias("id"))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, NO_BROADCASTS | shuffle_conf):
        counts_df = (
            join_lookup(facts_df, spark.range(num_rows))
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(collect_tuples(counts_df, "count"))[0] < num_rows / 8


def test_stream_join_salts_only_recent_hot_keys(spark, topic, folder):
    recent_df = make_df("id string", [("hot",)] * 9)
    lookup_df = make_df("id string, quota long", [("hot", 1), ("cold", 2)])
    topic.deliver(
        *(record("10:00", id=user_id) for user_id in ("hot", "hot", "cold", "unknown"))
    )
    with session_settings(spark, NO_BROADCASTS):
        joined_df = join_lookup(
            parse_messages(topic.stream), lookup_df, recent=lambda: recent_df
        )
        assert "xxhash64" in explain_plan(joined_df)
        stored_df = append_job(joined_df, folder).catch_up()
    assert collect_multiset(stored_df, "id", "quota") == collect_multiset(
        [("hot", 1), ("hot", 1), ("cold", 2)]
    )


def test_sliced_windows_match_native_window_functions():
    rng = Random(0)
    positions = rng.sample(range(-200, 200), 150)
    rows = [
        (rng.choice("ab"), position, rng.choice([None, -3, 1, 8]))
        for position in positions
    ]
    df = make_df("key string, place long, value long", rows)
    sliced = SlicedOrder(["key"], ["place"], F.floor(F.col("place") / 7))
    window = Window.partitionBy("key").orderBy("place")
    row_struct = F.struct("place", "value")
    cases = [
        (
            sliced.running_sums(df, it="value"),
            F.coalesce(F.sum("value").over(window), F.lit(0)),
        ),
        (sliced.previous(df, "it", "value"), F.lag(row_struct).over(window)),
        (sliced.following(df, "it", "value"), F.lead(row_struct).over(window)),
    ]
    for actual_df, expected_col in cases:
        assert collect_multiset(actual_df.collect()) == collect_multiset(
            df.withColumn("it", expected_col).collect()
        )


def test_global_running_sum_accumulates_across_partitions(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ordered = GlobalOrder(spark.range(100), "id")
    assert ordered.rows.select("_range").distinct().count() > 1
    running_sum, total = ordered.running_sum(F.col("id"))
    assert sorted(collect_tuples(ordered.rows.select(running_sum))) == [
        (x,) for x in accumulate(range(100))
    ]
    assert total == 4950


def test_scratch_space_uses_shared_folder_and_deletes_only_its_own_files(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_space(spark):
        scratch_file = get_first_input_file(materialize(spark.range(1)))
        assert scratch_file.exists() and scratch_file.is_relative_to(
            shared_folder(spark)
        )
    assert outer_file.exists() and not scratch_file.exists()

import inspect

import pytest

from celltally import catalog, schemas
from celltally.cli import main
from celltally.cli.arguments import build_parser
from celltally.cli.settings import PASSWORD_ENV_VAR, open_warehouse
from celltally.session import DEFAULTS, session_settings
from tests.support.rows import (
    at,
    collect_multiset,
    change,
    record,
    collect_tuples,
    user,
    write_table,
)


@pytest.fixture
def run(spark, folder):
    """Yield a CLI runner for the test's storage root, then restore the shared session's config."""
    with session_settings(spark, DEFAULTS):
        yield lambda *args: main([*map(str, args), "--root", folder])


def test_end_to_end_from_empty_database_to_serving_view(
    spark, run, tmp_path, topic, derby_url
):
    db_args = (
        "--database",
        derby_url,
        "--connections",
        2,
        "--alerts-table",
        "over_quota",
    )
    users_path = write_table(
        tmp_path / "users", schemas.USER_SCHEMA, [user("u1", 5), user("u2", 5)]
    )
    changes_path = write_table(
        tmp_path / "edits", schemas.USER_CHANGE_SCHEMA, [change(1, "09:00", "u2", 50)]
    )
    topic.deliver(
        record("10:00", 6),
        record("10:30", 7, id="u2"),
        record("11:00"),
        record("12:00"),
    )

    run("provision", "--users", users_path, *db_args)
    run("sync-users", "--changes", changes_path, *db_args)
    run("speed-layer", "--messages", topic.path, "--once", *db_args)
    run("batch-layer", "--hour", "2022-10-23T12:00+02:00", *db_args)
    run(
        "serve",
        "--cutover",
        "2022-10-23T11:00Z",
        "--output",
        tmp_path / "served",
        *db_args
    )

    assert collect_tuples(spark.read.jdbc(derby_url, "over_quota")) == [
        ("u1@example.com", 6, 5, at("10:00"))
    ]
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "served")), "id", "value"
    ) == collect_multiset(
        [("A", 14), ("chat", 14), ("u1@example.com", 7), ("u2@example.com", 7)]
    )


def test_report_after_archive_maintenance(spark, run, tmp_path, topic):
    deletes = [change(1, "09:00", "gone", op="delete")]
    changes_path = write_table(tmp_path / "edits", schemas.USER_CHANGE_SCHEMA, deletes)
    timestamps = ("2022-10-01", "10:00", "10:10", "12:00")
    topic.deliver(*map(record, timestamps), record("10:00", id="gone"))

    run("refill", "--messages", topic.path)
    run("erase", "--changes", changes_path)
    run("expire", "--cutoff", "2022-10-23T10:00")
    run("refile")
    run("compact")
    hour_args = ("--hour", "2022-10-01T00:00", "--until", "2022-10-23T11:00")
    run(
        "report",
        "user_sessions",
        *hour_args,
        "--set",
        "gap=60",
        "--output",
        tmp_path / "sessions"
    )

    sessions_df = spark.read.parquet(str(tmp_path / "sessions"))
    assert collect_multiset(sessions_df, "id", "session_start") == collect_multiset(
        [("u1", at("10:00")), ("u1", at("10:10"))]
    )


def test_monitor_prints_stored_results(run, topic, capsys):
    topic.deliver(record("10:00", app="video"), record("11:00"))
    run("monitor", "stream_top_apps", "--messages", topic.path, "--once")
    assert "video" in capsys.readouterr().out


def test_password_is_read_from_environment(spark, monkeypatch):
    # The host, user and password are dummy values; no connection is opened.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up")
    command = "batch-layer --root /lake --database jdbc:postgresql://db.invalid/x --database-user etl"
    database = open_warehouse(
        spark, build_parser().parse_args(command.split())
    ).database
    assert database._options.items() >= {"user": "etl", "password": "made-up"}.items()


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("speed-layer --topic usage", "needs --brokers"),
        ("sync-users", "needs --changes"),
        ("batch-layer --hour 2022-10-23T10:00 --until 2022-10-23T09:00", "lies before"),
        ("report user_sessions --set pause=5", "has no pause"),
        ("report user_sessions --set gap=long", "gap: invalid"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, line, complaint):
    with pytest.raises(SystemExit):
        run(*line.split())
    assert complaint in capsys.readouterr().err


def test_catalog_jobs_require_only_inputs_their_command_provides():
    shared_inputs = {"messages", "changes", "records", "users", "folder"}
    for jobs, extra_input in (
        (catalog.REPORTS, "hourly"),
        (catalog.MONITORS, "database"),
    ):
        assert jobs.keys() <= catalog.snapshot_queries().keys()
        for job in jobs.values():
            params = inspect.signature(job).parameters.values()
            assert {p.name for p in params if p.default is p.empty} <= {
                *shared_inputs,
                extra_input,
            }

from celltally.models.recommendations import recommend_apps
from celltally.session import session_settings
from tests.support.plans import NO_BROADCASTS
from tests.support.rows import make_archive_df, record, collect_tuples
from tests.support.shuffles import count_shuffled


def test_scores_are_not_shuffled_even_with_broadcasts_disabled(spark):
    n_users = 2000
    apps = [f"app{n:02}" for n in range(60)]
    power_user_rows = [record("10:00", id="collector", app=app) for app in apps]
    single_app_rows = [record("10:00", id=f"u{n}", app=apps[0]) for n in range(n_users)]
    with session_settings(spark, NO_BROADCASTS), count_shuffled() as metrics:
        actual = collect_tuples(
            recommend_apps(make_archive_df(*power_user_rows, *single_app_rows)),
            "place",
            "app",
        )
    assert sorted(actual) == sorted([*enumerate(apps[1:6], 1)] * n_users)
    assert metrics.rows < n_users * len(apps) / 2

"""Profile histories against SQL, and late profiles that fit into the stored ones."""

import os
from datetime import datetime, timezone

import pytest

from shoplens.plans import profiles
from shoplens.sources.tables import read_table

from .conftest import data_dir, scale_dir
from .sqlcheck import assert_same_rows


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_matches_sql(spark, sf):
    folder = scale_dir(sf) if sf != "odd" else os.path.join(data_dir(), "odd")
    assert_same_rows(profiles.user_profile_history(spark, folder), profiles.USER_PROFILE_HISTORY_SQL, folder)


def test_late_profiles_take_their_place(spark, scratch_dir):
    folder = scale_dir("0.001")
    table = profiles.received_profiles(os.path.join(scratch_dir, "profiles"))
    users = profiles.bucketed_users(read_table(spark, folder, "user_info"))
    for part in ("second(ingest_time) % 3 = 2", "second(ingest_time) % 3 = 0", "true"):
        table.write(users.where(part))
    assert_same_rows(profiles.profile_history(table.read(spark)), profiles.USER_PROFILE_HISTORY_SQL, folder)


def test_a_profile_that_comes_back_begins_a_new_period(spark):
    # Made-up levels of one user, by day of arrival.
    rows = [("u", None, level, None, None, datetime(2024, 3, day, tzinfo=timezone.utc)) for day, level in
            [(1, "1"), (2, "1"), (3, "2"), (3, None), (5, "1"), (6, None), (7, None)]]
    schema = "id string, login_name string, user_level string, birthday string, gender string, ingest_time timestamp"
    found = profiles.profile_history(spark.createDataFrame(rows, schema)).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.user_level) for r in found] == [
        (1, 3, "1"), (3, 5, "2"), (5, 6, "1"), (6, None, None)
    ]

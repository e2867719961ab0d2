"""Tests for the de-identified session release."""

import pytest

from footfall.sources.versioned import read_current_table
from footfall.upkeep import release
from footfall.upkeep.queries import deidentified_session_release
from tests.comparing import assert_matches_sql, rows_of
from tests.shops import action, write_dataset

USER_PROFILES = [
    ("female", 31, "*", "cook"),
    ("female", 39, "*", "cook"),
    ("female", 30, "Avon", "cook"),
    ("female", 35, "Avon", "judge"),
    ("female", 33, "*", "judge"),
    ("female", 34, "avon", "cook"),
    (None, 120, "Avon", "cook"),
    ("", 9, "Avon", "cook"),
    ("male", 50, None, None),
]


@pytest.fixture
def village(tmp_path):
    """Nine users with one valid session each (two for the first), plus a bad-timestamp and an unknown-user session."""
    users = [
        dict(zip(("user_id", "sex", "age", "city", "professional"), (n, *profile)))
        for n, profile in enumerate(USER_PROFILES)
    ]
    log = [action(f"s{n}", n % 9, "2024-01-01 9:00:00") for n in range(10)]
    log += [action("untimed", 9, "never"), action("stranger", 99, "2024-01-01 9:00:00")]
    return write_dataset(tmp_path / "data", log, [*users, users[8] | {"user_id": 9}])


def test_users_are_generalized_to_lowest_k_anonymous_level(spark, village, folder):
    released_df = deidentified_session_release(spark, village, folder.path, min_users=2)
    assert released_df.columns == release.RELEASE_COLUMNS
    assert rows_of(released_df.groupBy(released_df.columns[:6]).count()) == [
        (0, "female", "30", "*", "cook", 2, 3),
        (1, "female", "30", "Avon", "*", 2, 2),
        (2, "female", "30", "*", "*", 2, 2),
        (3, "", "*", "*", "*", 2, 2),
    ]
    expected_coverage = [
        (None, 1, 1),
        (0, 2, 3),
        (1, 2, 2),
        (2, 2, 2),
        (3, 2, 2),
        (4, 0, 0),
    ]
    assert rows_of(read_current_table(folder / "coverage")) == expected_coverage

    assert (
        deidentified_session_release(spark, village, folder.path, min_users=10).count()
        == 0
    )
    assert rows_of(read_current_table(folder / "coverage").filter("users > 0")) == [
        (None, 9, 10)
    ]


def test_k_anonymity_violation_blocks_release(spark, village, folder, monkeypatch):
    place_users = release.place_users
    monkeypatch.setattr(
        release,
        "place_users",
        lambda users, min_users, keep: place_users(users, 1, keep),
    )
    with pytest.raises(release.ReleaseError, match="7 profiles"):
        deidentified_session_release(spark, village, folder.path, min_users=2)
    assert not folder.exists()


def test_matches_reference_sql_on_realistic_data(spark, medium_shop):
    released_df = deidentified_session_release(spark, medium_shop)
    assert (
        assert_matches_sql(deidentified_session_release, released_df, medium_shop) > 0
    )

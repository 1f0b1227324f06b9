"""Test reports and audits against hand-calculated results on a small synthetic dataset."""

from datetime import date
from decimal import Decimal

import pytest

from nightmart.jobs import JOBS
from tests.comparison import sorted_rows
from tests.tables import at, create_source

# Timestamps immediately before and at a week boundary. Monday is also the report date.
SUNDAY = at("2024-01-14 23:59:59.999999")
MONDAY = at("2024-01-15")
WEEK_1 = date(2024, 1, 8)
WEEK_2 = date(2024, 1, 15)
JANUARY = date(2024, 1, 1)
DAY_1, DAY_2 = SUNDAY.date(), MONDAY.date()
NEXT_SNAPSHOT = at("2024-01-15 06:00")


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert rows to dicts keyed by column name, duplicating the first row."""
    return [dict(zip(columns.split(), row)) for row in (rows[0], *rows)]


TABLES = {
    "users": records(
        "id created_at name deleted_at",
        (1, SUNDAY, "Zoë 2"),
        (2, SUNDAY, "李", MONDAY),
        (3, MONDAY, ""),
        (4, None, None),
    ),
    "doctors": records(
        "id specialist practice_city",
        (1, "sleep", "North"),
        (2, "sleep", None),
        (3, "sleep", "North"),
        (4, None, None),
    ),
    "complaints": records(
        "id age gender", (1, 29, "female"), (2, 20, "female"), (3, 121, "")
    ),
    "consultations": records(
        "id user_id doctor_id complaint_id status payment_status is_accepted created_at updated_at",
        (1, 1, 1, 1, "done", "settlement", True, SUNDAY, SUNDAY),
        (2, 1, 1, 1, "active", "settlement", True, SUNDAY, NEXT_SNAPSHOT),
        (3, None, 1, 2, "incoming", "pending", True, SUNDAY),
        (4, 2, 2, 1, "Done", "settlement", None, MONDAY, NEXT_SNAPSHOT),
        (5, 2, 404, 3, "done", "settlement", False, None),
        (6, 3, 2, 3, "done", None, True, MONDAY),
    ),
    "payments": records(
        "id consultation_id price status payment_type bank updated_at",
        (1, 1, Decimal("10.50"), "settlement", "card", "a", SUNDAY),
        (2, 1, Decimal("4"), "failed", "card", "a", SUNDAY),
        (3, 2, None, "settlement", "card", "", SUNDAY),
        (4, 4, Decimal("7"), "Settlement", "card", None, MONDAY),
        (5, 5, Decimal("2"), "settlement", None, None, None),
    ),
    "ratings": records(
        "id user_id doctor_id rate updated_at",
        (1, 1, 1, 5, SUNDAY),
        (2, 2, 1, None, SUNDAY),
        (3, 1, 1, 10, MONDAY),
        (4, 1, 2, 2, None),
    ),
    "mood_types": records("id name", (1, "calm"), (2, None)),
    "moods": records(
        "id user_id mood_type_id date",
        (1, 1, 1, "2024-01-15"),
        (2, 1, 1, "2024-01-15"),
        (3, None, 2, "2024-01-15"),
        (4, 2, 404, "2024-01-15"),
        (5, 2, 1, "2024-02-30"),
    ),
    "forums": records("id doctor_id name", (1, 1, "busy"), (2, None, "idle")),
    "posts": records(
        "id user_id forum_id created_at",
        (1, 2, 1, SUNDAY),
        (2, 1, 1),
        (3, None, 1),
        (4, 1, 404),
    ),
    "publications": records(
        "id kind doctor_id title",
        (1, "article", 1, "One!"),
        (2, "article", 1, "Two"),
        (3, "article", 1, "Idle"),
        (1, "music", None, "No. 9"),
    ),
    "engagements": records(
        "kind content_id activity user_id updated_at created_at",
        ("article", 2, "like", 1, SUNDAY, NEXT_SNAPSHOT),
        ("article", 2, "view", None, SUNDAY, at("2024-01-15 05:59:59.999999")),
        ("article", 2, "view", 1, MONDAY),
        ("article", 1, "view", 1, MONDAY),
        ("article", 1, "view", 3, at("2024-01-08 23:59")),
        ("story", 1, "view", 2, None),
        ("post", 1, "like", 404, None),
        ("post", None, "like", None, None),
    ),
}

EXPECTED = {
    "doctor_scorecard": [
        (1, "sleep", 3, 1, 14.5, 2, 7.5, 1),
        (2, "sleep", 1, 1, 0, 1, 2.0, 2),
        (3, "sleep", 0, 0, 0, 0, None, 2),
        (4, None, 0, 0, 0, 0, None, 1),
    ],
    "consultation_funnel": [
        (WEEK_1, "sleep", 3, 3, 2, 1, 1 / 3),
        (WEEK_2, "sleep", 2, 1, 0, 0, 0),
        (None, None, 1, 0, 0, 0, 0),
    ],
    "revenue_rollup": [
        (0, None, None, None, 4, 2, 16.5),
        (1, JANUARY, None, None, 3, 1, 14.5),
        (1, None, None, None, 1, 1, 2),
        (2, JANUARY, "sleep", None, 3, 1, 14.5),
        (2, None, None, None, 1, 1, 2),
        (3, JANUARY, "sleep", "North", 3, 1, 14.5),
        (3, None, None, None, 1, 1, 2),
    ],
    "payment_method_mix": [
        (WEEK_1, "card", "", 1, 1, 0, 1, 1 / 3),
        (WEEK_1, "card", "a", 2, 1, 10.5, 1 / 2, 2 / 3),
        (WEEK_2, "card", None, 1, 0, 0, 0, 1),
        (None, None, None, 1, 1, 2, 1, 1),
    ],
    "complaint_demographics": [
        ("sleep", 20, "female", 3, 2, 3 / 4),
        ("sleep", None, "", 1, 1, 1 / 4),
        (None, None, "", 1, 1, 1),
    ],
    "mood_daily_distribution": [
        (DAY_2, "calm", 2, 1, 1 / 2),
        (DAY_2, None, 2, 1, 1 / 2),
    ],
    "user_activity_profile": [
        (1, 2, 2, 2, 2, 2, 14.5, NEXT_SNAPSHOT),
        (2, 0, 1, 1, 2, 1, 2, None),
        (3, 0, 1, 0, 0, 1, 0, at("2024-01-08 23:59")),
        (4, 0, 0, 0, 0, 0, 0, None),
    ],
    "weekly_retention": [(WEEK_1, 0, 2, 1, 1 / 2), (WEEK_1, 1, 2, 1, 1 / 2)],
    "top_content_daily": [
        ("article", WEEK_1, 1, 1, "One!", 0, 1),
        ("article", DAY_1, 1, 2, "Two", 2, 1),
        ("article", DAY_2, 1, 1, "One!", 0, 1),
        ("article", DAY_2, 2, 2, "Two", 0, 1),
    ],
    "content_engagement_trend": [
        ("article", 1, 0, 2, 1, 1, 0, 1),
        ("article", 2, 2, 2, 4, 0, 1, None),
        ("article", 3, 0, 0, 0, 0, None, None),
        ("music", 1, 0, 0, 0, 0, None, None),
        ("post", 1, 1, 0, 0, 0, None, None),
        *(("post", n, 0, 0, 0, 0, None, None) for n in (2, 3, 4)),
    ],
    "author_engagement": [(1, "article", 3, 1, 2, 4, 2)],
    "forum_activity": [
        (1, 1, "busy", 3, 2, 1, SUNDAY, 1),
        (2, None, "idle", 0, 0, 0, None, None),
    ],
    "late_engagement_corrections": [("article", 2, DAY_1, 0, 1, 2, 0)],
    "reconcile_engagement": [
        ("article", "like", DAY_1, 2, 0, 0, 0, 2, 1),
        ("article", "view", WEEK_1, 1, 0, 0, 0, 1, 0),
        ("article", "view", DAY_1, 1, 0, 0, 0, 1, 0),
        ("article", "view", DAY_2, 2, 0, 0, 0, 2, 0),
        ("post", "like", None, 2, 1, 0, 1, 0, 0),
        ("story", "view", None, 1, 0, 1, 0, 0, 0),
    ],
    "backfill_rating_history": [(1, DAY_1, 2, 5, 2), (1, DAY_2, 3, 20 / 3, 3)],
    "audit_references": [
        ("consultations", "complaint_id", 7, 0, 0, 0),
        ("consultations", "doctor_id", 7, 0, 1, 0),
        ("consultations", "user_id", 7, 1, 0, 2),
        ("engagements", "content_id", 9, 1, 1, 0),
        ("engagements", "user_id", 9, 2, 1, 1),
        ("forums", "doctor_id", 3, 1, 0, 0),
        ("moods", "mood_type_id", 6, 0, 1, 0),
        ("moods", "user_id", 6, 1, 0, 2),
        ("payments", "consultation_id", 6, 0, 0, 0),
        ("posts", "forum_id", 5, 0, 1, 0),
        ("posts", "user_id", 5, 1, 0, 2),
        ("publications", "doctor_id", 5, 1, 0, 0),
        ("ratings", "doctor_id", 5, 0, 0, 0),
        ("ratings", "user_id", 5, 0, 0, 1),
    ],
    "audit_scrubbing": [
        ("doctors", "address", 0, 0, 0, 0),
        ("doctors", "name", 0, 0, 0, 0),
        ("doctors", "practice_city", 3, 0, 0, 0),
        ("doctors", "practice_location", 0, 0, 0, 0),
        ("doctors", "specialist", 4, 0, 0, 0),
        ("publications", "title", 1, 1, 0, 1),
        ("users", "address", 0, 0, 0, 0),
        ("users", "name", 4, 3, 1, 5),
    ],
    "audit_status_spellings": [("status", "Done", "done", 1)],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return create_source(tmp_path_factory.mktemp("by_hand"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, source, name):
    assert sorted_rows(JOBS[name](spark, source)) == EXPECTED[name]


def test_adjusted_ratings_correct_for_user_bias(spark, tmp_path):
    # The global mean is 4. Iteration 1 gives doctor biases -1/3 and 1/2, then user biases 11/18 and -5/6.
    ratings = records(
        "id user_id doctor_id rate",
        (1, 1, 1, 5),
        (2, 1, 2, 5),
        (3, 2, 1, 2),
        (4, 2, 2, 0),
    )
    source = create_source(tmp_path, ratings=ratings)
    adjusted_df = JOBS["adjusted_doctor_ratings"](
        spark, source, iterations=2, shrinkage=1
    )
    expected = [
        (1, 2, 3.5, pytest.approx(4 - 7 / 27)),
        (2, 1, 5, pytest.approx(4 + 7 / 36)),
    ]
    assert sorted_rows(adjusted_df) == expected

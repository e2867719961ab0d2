"""Tests for reports over the full action log, using small inputs with hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from footfall.registry import all_queries
from tests.comparing import rows_of
from tests.shops import action, write_dataset

HOUR, DAY = 3600, 86400


def at(seconds) -> datetime:
    """Return the timestamp `seconds` after the start of Monday, 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(seconds=seconds)


def day(offset) -> date:
    return at(offset * DAY).date()


def row(session, seconds, user=1, **columns):
    return action(session, user, str(at(seconds)), **columns)


def click(session, seconds, category, product=None, **columns):
    return row(
        session,
        seconds,
        click_category_id=category,
        click_product_id=product,
        **columns,
    )


def search(session, seconds, keyword, **columns):
    return row(session, seconds, search_keyword=keyword, **columns)


def order(session, seconds, categories="1", products=None, **columns):
    return row(
        session,
        seconds,
        order_category_ids=categories,
        order_product_ids=products,
        **columns,
    )


def pay(session, seconds, categories="1", products=None, **columns):
    return row(
        session,
        seconds,
        pay_category_ids=categories,
        pay_product_ids=products,
        **columns,
    )


def change(change_id, seconds, change_type, **profile):
    return {
        "change_id": change_id,
        "changed_at": at(seconds),
        "change_type": change_type,
        "user_id": 1,
        **profile,
    }


class Case(NamedTuple):
    log: list
    expected: list
    only: str = "true"
    changes: tuple = ()


USERS = [
    {"user_id": 1, "age": 39, "city": "Avon", "sex": "male"},
    {"user_id": 2, "age": 120, "city": ""},
]
PAGES = [
    row("a", 0, page_id=2),
    row("a", 0, page_id=1),
    row("a", 5),
    row("a", 700, page_id=1),
    row("b", 0, page_id=1),
]

CASES = {
    # An inactivity gap of exactly 1800 seconds does not start a new visit.
    "inactivity_visits": Case(
        [row("a", 0), row("a", 0), row("b", 1800), row(None, 3601)],
        [(1, 1, at(0), at(1800), 3, 2), (1, 2, at(3601), at(3601), 1, 0)],
    ),
    # Session a spans an hour with no events and is still active in the second that session c starts.
    "concurrent_sessions": Case(
        [
            row("a", HOUR - 1),
            row("a", 2 * HOUR),
            row("b", 10),
            row("c", 2 * HOUR),
            row("c", 2 * HOUR + 5),
        ],
        [
            (at(0), 2, 2, 1, at(10)),
            (at(HOUR), 0, 1, 1, at(HOUR)),
            (at(2 * HOUR), 1, 2, 2, at(2 * HOUR)),
        ],
    ),
    "payment_keyword_attribution": Case(
        [
            search("a", 0, "tea"),
            search("a", 0, "cup"),
            pay("a", 0),
            pay("b", DAY, products="1,2"),
            pay("b", DAY + 1),
        ],
        [("", 1, 1, 0), ("cup", 2, 1, 2)],
    ),
    # The lags are 1800, 1801, 86400 and 86401 seconds; the last order was paid before it was placed.
    "order_payment_lag": Case(
        [order("a", 0, products=f"{lag},7") for lag in (1800, 1801, DAY, DAY + 1, -1)]
        + [
            pay("b", lag, products=f"7,{lag}") for lag in (1800, 1801, DAY, DAY + 1, -1)
        ],
        [(day(0), 5, 4, 1, 3, (1801 + DAY) / 2)],
    ),
    "purchase_funnel": Case(
        [
            search("a", 5, "x"),
            click("a", 5, 1),
            order("a", 5),
            pay("a", DAY),
            click("b", 4, 1),
            search("b", 5, "x"),
        ]
        + [order("b", 6), pay("c", 0)],
        [(day(0), 3, 2, 1, 1, 1)],
    ),
    "page_transitions": Case(PAGES, [(1, 2, 1, 1 / 3, 0.0), (2, 1, 1, 1.0, 700.0)]),
    "landing_exit_pages": Case(
        [*PAGES, pay("a", 9)], [(1, 3, 2, 2, 1, 1, 0.5), (2, 1, 0, 0, 0, 0, None)]
    ),
    # A click in the same second as either search marks the first search as successful.
    "search_refinements": Case(
        [
            search("a", 0, "te"),
            search("a", 0, "tea"),
            search("a", 9, "cup"),
            click("a", 9, 1),
            search("a", 700, "pot"),
        ]
        + [search("b", 0, "te"), search("b", 1, "te"), search("b", 900, "Tea")],
        [("te", "Tea", 1, 1, 0.5), ("te", "tea", 1, 1, 0.5)],
    ),
    "keyword_performance": Case(
        [
            click("a", 0, 1),
            search("a", 1, " Tea\tPOT"),
            search("a", 1, "urn"),
            click("a", 1, 9),
            click("a", 900, 4),
        ]
        + [search(None, 0, "tea pot")],
        [("tea pot", 2, 1, 2, 4), ("urn", 1, 1, 0, None)],
    ),
    "user_activity_profile": Case(
        [
            click("a", 0, 9),
            click("b", DAY, 4),
            search("", DAY + 1, ""),
            order("b", 5),
            pay("b", 2 * DAY, user=None),
        ],
        [(1, 2, 2, at(DAY + 1), 0, 2, 1, 0, 4), (2, 0, 0, None, 0, 0, 0, 0, None)],
    ),
    "weekly_retention": Case(
        [
            row("a", 7 * DAY - 1),
            row("a", 14 * DAY),
            row("b", 0, user=2),
            row("c", 7 * DAY, user=3),
        ],
        [(day(0), 0, 2, 2, 1.0), (day(0), 2, 2, 1, 0.5), (day(7), 0, 1, 1, 1.0)],
    ),
    "rolling_active_users": Case(
        [row("a", 0), row("b", 6 * DAY, user=2), row("b", 7 * DAY, user=2)],
        [(day(0), 1, 1, 1, 1.0), (day(6), 1, 2, 1, 0.5), (day(7), 1, 1, 0, 1.0)],
    ),
    "daily_session_bands": Case(
        [
            row("a", DAY - 1),
            row("a", DAY + 1799),
            row("b", 0),
            row("b", 1801),
            *[row("c", 0)] * 4,
        ],
        [(day(0), "step_length", "1_3", 2, 3), (day(0), "step_length", "4_6", 1, 3)]
        + [
            (day(0), "visit_length", "10m_30m", 1, 3),
            (day(0), "visit_length", "30m", 1, 3),
        ],
        only="sessions > 0",
    ),
    "segment_session_cube": Case(
        [
            row("a", 0),
            pay("a", 9),
            row("b", 0),
            row("c", 0, user=2),
            row("d", 0, user=3),
        ],
        [(5, "*", "", "*", 1, 1, 0, 0.0, 1.0), (5, "*", "30", "*", 2, 1, 1, 4.5, 1.5)]
        + [(7, "*", "*", "*", 3, 2, 1, 3.0, 4 / 3)],
        only="rolled_up IN (5, 7)",
    ),
    # A 61-event session is classified as a bot if it lasts 121 or 86401 seconds, but not 122 or 86400.
    "robot_free_category_ranking": Case(
        [
            click(f"s{span}", span * (step == 0), span)
            for span in (121, 122, DAY, DAY + 1)
            for step in range(61)
        ],
        [
            (121, 3, 1, 0, 0, 0, 61),
            (122, 1, 2, 61, 0, 0, 0),
            (DAY, 2, 3, 61, 0, 0, 0),
            (DAY + 1, 4, 4, 0, 0, 0, 61),
        ],
    ),
    "category_ranking": Case(
        [click(None, 0, 9), order("a", 0, "4,4,5,x"), pay("a", 0, "5,3")],
        [(3, 4, 0, 0, 1), (4, 2, 0, 2, 0), (5, 3, 0, 1, 1), (9, 1, 1, 0, 0)],
    ),
    "top_categories_by_city": Case(
        [click("a", 0, 9, user=2), order("a", 1, "4,4"), click("b", 0, 5, user=2)],
        [("Avon", 1, 9, 1, 0, 0), ("Avon", 2, 4, 0, 2, 0)],
    ),
    "daily_category_movers": Case(
        [click("a", 0, category) for category in range(12)]
        + [click("a", DAY, 11)] * 3
        + [click("a", 3 * DAY, 11)],
        [(day(1), 1, 11, 3, 0, 0, 12, 2), (day(3), 1, 11, 1, 0, 0, None, 1)],
        only="category_id = 11",
    ),
    "top_products_per_category": Case(
        [
            click("a", 0, 1, 7),
            order("a", 0, "1,x,2", "8,7"),
            order("a", 0, "1", "8,9"),
            pay("a", 0, "1,1", "6,6"),
        ],
        [
            (1, 1, 7, 1, 0, 0),
            (1, 2, 8, 0, 1, 0),
            (1, 3, 6, 0, 0, 2),
            (2, 1, 7, 0, 1, 0),
        ],
    ),
    "top_sessions_every_category": Case(
        [
            click("b", 0, 1),
            click("a", 0, 1),
            click("c", 0, 1),
            click("c", 0, 1),
            click("", 0, 1),
        ],
        [(1, 1, "c", 2, 3, 0.5), (1, 2, "a", 1, 3, 0.25), (1, 3, "b", 1, 3, 0.25)],
    ),
    "category_conversion": Case(
        [
            click("a", 9, 1),
            order("a", 0, "1,2"),
            pay("a", 0, "1,2"),
            click("b", 0, 1),
            pay("b", 0),
        ],
        [(1, 2, 1, 1, 0, 0.5, 1.0), (2, 0, 0, 0, 1, None, None)],
    ),
    "category_pair_affinity": Case(
        [
            click(f"s{n}", 0, category)
            for category, sessions in {1: 8, 2: 5, 3: 4}.items()
            for n in range(sessions)
        ]
        + [click("t", 0, 2), click("u", 0, 4)],
        [(1, 2, 5, 8, 6, 5 * 10 / (8 * 6), 5 / 9)],
    ),
    "ordered_together_products": Case(
        [order("a", 0, products=basket) for basket in ("1,2,2", "3,1", "3,1", "1")],
        [(1, 1, 3, 2, 0.5), (1, 2, 2, 1, 0.25), (2, 1, 1, 1, 1.0), (3, 1, 1, 2, 1.0)],
    ),
    "frequent_order_categories": Case(
        [
            order("a", 0, "10,2"),
            order("a", 1, "3"),
            order("b", 0, "3,2,10,4"),
            order("c", 0, "2"),
            order("d", 0, ""),
        ],
        [("2,10", 2, 2, 2 / 3, 1.0), ("2,3", 2, 2, 2 / 3, 1.0)]
        + [("2,3,10", 3, 2, 2 / 3, 1.5), ("3,10", 2, 2, 2 / 3, 1.5)],
    ),
    "frequent_click_sequences": Case(
        [
            click(session, second, category)
            for session in "abc"
            for second, category in [(0, 9), (1, 5), (1, 4), (2, 9)]
        ]
        + [click("d", 0, 5), click("d", 1, 4)],
        [
            ("4>5", 2, 3, 0.75),
            ("9>4", 2, 3, 0.75),
            ("9>4>5", 3, 3, 0.75),
            ("9>5", 2, 3, 0.75),
        ],
    ),
    "full_size_session_sample": Case(
        [row("b", 0), row("a", HOUR - 1), row("a", HOUR), row("c", HOUR)],
        [(at(0), 1, "a", 2, 1.0), (at(0), 2, "b", 2, 1.0), (at(HOUR), 1, "c", 1, 1.0)],
    ),
    "late_arrival_profile": Case(
        [
            row("a", DAY) | {"date": f"2024-01-{load_day}"}
            for load_day in ("01", "02", "05", "05", "5")
        ],
        [(day(1), -1, 1, 1, 0.25), (day(1), 0, 1, 1, 0.5), (day(1), 3, 2, 1, 1.0)],
    ),
    "sessions_with_profile_as_of": Case(
        [
            row("a", 9),
            row("b", 10),
            row("c", 10),
            row("d", 900),
            row("e", 901),
            row("f", 0, user=3),
        ],
        [("a", 1, at(9), "snapshot", 39, None, "Avon", "male")]
        + [
            (session, 1, at(start), "change", 41, None, None, None)
            for session, start in zip("bcd", (10, 10, 900))
        ]
        + [
            ("e", 1, at(901), "deleted", *[None] * 4),
            ("f", 3, at(0), "unknown", *[None] * 4),
        ],
        changes=(
            change(2, 10, "update", age=41),
            change(1, 10, "update", age=40),
            change(3, 900.5, "delete"),
        ),
    ),
    # Product 1 transitions to itself, product 2 and exit equally often, so its order probability converges to 0.5.
    "product_order_chance": Case(
        [
            click("a", 0, 0, 1),
            click("a", 1, 0, 1),
            order("a", 2),
            click("a", 2, 0, 2),
            click("b", 0, 0, 1),
        ],
        [(1, 3, 0.0, (1 - 3**-19) / 2), (2, 1, 1.0, 1.0)],
    ),
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    def run_case(name, case_dir):
        data_dir = write_dataset(
            case_dir, CASES[name].log, USERS, changes=CASES[name].changes
        )
        return rows_of(all_queries()[name](spark, data_dir).filter(CASES[name].only))

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(answers, name):
    expected = [
        tuple(
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in expected_row
        )
        for expected_row in CASES[name].expected
    ]
    assert answers[name].result() == expected

"""Input tables for tests. All users, actions and messages are synthetic, and malformed values are intentional."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from footfall.sources.schemas import (
    BACKFILL,
    FEED,
    INPUT_TABLES,
    LOG,
    TASK_RUNS,
    TASKS,
    USER_CHANGES,
    USERS,
)
from footfall.sources.shop import table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}

MAX_BIGINT = 2**63 - 1


def write_rows(path, table: str, rows) -> None:
    """Write rows to a single Parquet file using the input table's schema. Missing columns are null."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in INPUT_TABLES[table].items()
        }
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_dataset(
    data_dir, log=(), users=(), tasks=(), feed=(), changes=(), backfill=(), runs=()
) -> str:
    tables = {LOG: log, USERS: users, TASKS: tasks, FEED: feed, USER_CHANGES: changes}
    for table, rows in {**tables, BACKFILL: backfill, TASK_RUNS: runs}.items():
        write_rows(table_path(data_dir, table), table, rows)
    return str(data_dir)


def action(session_id, user_id, action_time, **columns) -> dict:
    """Build a log row whose load date is the date part of ``action_time``."""
    return dict(
        date=action_time[:10],
        session_id=session_id,
        user_id=user_id,
        action_time=action_time,
        **columns,
    )


def task(task_id: int, **parameters) -> dict:
    return {
        "task_id": task_id,
        "task_param": json.dumps({key: [value] for key, value in parameters.items()}),
    }


SAMPLE_USERS = [
    {
        "user_id": 1,
        "age": 10,
        "professional": "teacher",
        "city": "city1",
        "sex": "male",
    },
    {
        "user_id": 2,
        "age": 50,
        "professional": "doctor",
        "city": "city2",
        "sex": "female",
    },
    {
        "user_id": 3,
        "age": 51,
        "professional": "teacher",
        "city": "city2",
        "sex": "male",
    },
]
SAMPLE_LOG = [
    action("s1", 1, "2019-02-27 7:00:00", search_keyword="teapot"),
    action("s1", 1, "2019-02-27 7:00:01", search_keyword="tea"),
    action("s1", 1, "2019-02-27 7:00:02", click_category_id=12),
    action("s1", 1, "2019-02-27 7:00:03", click_category_id=1),
    action("s2", 2, "2019-02-27 9:59:45", click_category_id=1),
    action("s2", 2, "2019-02-27 10:00:00", click_category_id=1),
    action("s2", 2, "2019-02-27 10:00:10", order_category_ids="1,2,2"),
    action("s2", 2, "2019-02-27 10:00:15", pay_category_ids="2"),
    action("s2", 2, "2019-02-28 0:00:01", click_category_id=7),
    action("s3", 3, "2019-02-27 10:30:00", click_category_id=12),
    action("s4", 9, "2019-02-27 11:00:00", click_category_id=5),
]
SAMPLE_DATE_RANGE = {"startDate": "2019-02-27", "endDate": "2019-02-27"}


def write_sample_dataset(data_dir) -> str:
    """Write an 11-row dataset that can be checked by hand. Task 1 is unfiltered, 2 filters by age, and 3 is invalid."""
    tasks = [
        task(1, **SAMPLE_DATE_RANGE),
        task(2, **SAMPLE_DATE_RANGE, startAge="10", endAge="50"),
        task(3, startDate="2019-02-30"),
    ]
    return write_dataset(data_dir, SAMPLE_LOG, SAMPLE_USERS, tasks)


_KEYWORDS = [
    *[
        "tea",
        "Tea",
        " tea\t",
        "tea  pot",
        "TEA\nPOT",
        "teapot",
        "a,b",
        "",
        " ",
        "it's ${x}",
    ],
    # NFC and NFD forms of one letter, and two characters that sort differently by code point and by UTF-16 code unit.
    *["\u00e9", "e\u0301", "\uff5e", "🎁"],
]
_INVALID_TIMES = [
    None,
    "",
    "2024-02-30 1:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10 1:00:60",
    "2024-03-10T01:00:00",
    "2024-03-10 01:00:00\n",
    "2024-03-10 01:00:00.0",
    "0000-01-01 00:00:00",
]
_INVALID_DATES = [None, "", "2024-03-09x", "2024-3-9", "unknown", "2024-02-30", "a/b=c"]
_EDGE_CASE_ID_TOKENS = ["", " 2", "x", "1.0", "+3", "-0", "007", str(MAX_BIGINT + 1)]
_CATEGORIES = [0, 0, 0, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 21, -1, MAX_BIGINT]
_USER_IDS = [*range(-2, 40), MAX_BIGINT]
_MIDNIGHT = datetime(2024, 3, 10)

_EDGE_CASE_PARAMETERS = [
    '{"startDate":["2024-03-09"],"endDate":["2024-03-09"]}',
    '{"startDate":["2024-03-09"],"endDate":["2024-03-11"],"startAge":["0"],"endAge":[60]}',
    '{"startDate":["2024-03-10"]}',
    '{"startDate":["2024-02-01"],"keywords":["tea,,🎁,it\'s ${x}"],"owner":{"a":1,"a":2}}',
    '{"startDate":["2024-02-01"],"categoryIds":["x,-1,+21, 0"],"sex":["male","female"]}',
    '{"startDate":["2024-02-01"],"cities":[","]}',
    '{"startDate":["2024-02-01"],"cities":["Avon, Avon,*"],"professionals":["cook"],"startAge":["30"]}',
    '{"startDate":["2024-02-01"],"sex":"x","sex":["female"],"endAge":[""],"endage":["30"],"startAge":["-5"]}',
    '{"startDate":["2024-03-11"],"endDate":["2024-03-09"],"sex":null,"cities":[],"keywords":[null]}',
    '{"startDate":["2024-03-10"],"endDate":["2024-03-10"],"startAge":["50"],"endAge":["20"]}',
    '{"startDate":["2024-03-10"],"startAge":[35.0]}',
    '{"startDate":["2024-03-10"],"sex":"[\\"male\\"]"}',
    '{"startDate":["2024-03-10"]} trailing',
    '{"startdate":["2024-03-10"]}',
    '{"startDate":["2024-03-10 "]}',
    "{'startDate':['2024-03-10']}",
    '[{"startDate":["2024-03-10"]}]',
    "null",
    "",
    None,
]
_EDGE_CASE_PAYLOADS = [
    "{}",
    ' {"user_id":null,"search_keyword":"\\u00e9\\n\\"","User_id":"x"} ',
    '{"user_id":"7"}',
    '{"user_id":7.0}',
    '{"page_id":1e2}',
    '{"page_id":true}',
    '{"page_id":{"a":1,"a":2}}',
    f'{{"user_id":{MAX_BIGINT},"page_id":{-MAX_BIGINT - 1}}}',
    f'{{"user_id":{MAX_BIGINT + 1}}}',
    '{"user_id":"x","user_id":2,"session_id":"a","session_id":null}',
    '{"user_id":2,"user_id":"2"}',
    '{"session_id":12,"search_keyword":{"a":[1,null]},"order_product_ids":[1,2],"action_time":false}',
    '{"user_id":1}{"user_id":2}',
    '{"user_id":1},{"user_id":2}',
    '{"user_id":1}]} rest',
    '{"user_id":1',
    "[{}]",
    "null",
    "",
    None,
]


def write_edge_case_dataset(data_dir, seed: int = 7) -> str:
    """Write a small dataset of edge cases, with many tied timestamps and a hot session holding a third of the log."""
    rng = random.Random(seed)
    log = []
    for i in range(150):
        day_offset = rng.choice([-15, -8, -7, -1, -1, 0, 0, 0, 1, 2])
        start_time = _MIDNIGHT + timedelta(
            days=day_offset, seconds=rng.choice([0, 6590, 7195, 9000, 10799, 86390])
        )
        log += _generate_session(
            rng,
            f"s{i}",
            rng.choice([*_USER_IDS, None]),
            start_time,
            rng.choice([1, 2, 5, 8, 35]),
        )
    for i in range(6):
        log += [
            action(
                f"script{i}",
                i,
                f"2024-03-10 2:30:{step // 2:02d}",
                click_category_id=step + i,
            )
            for step in range(64)
        ]
    log += _generate_session(
        rng, "endless", 1, _MIDNIGHT - timedelta(days=1), len(log) // 2
    )
    log += [
        {**row, "date": rng.choice([row["date"], "2024-03-12", None, ""])}
        for row in rng.sample(log, 120)
    ]
    rng.shuffle(log)
    conversion_fields = {
        "search_keyword": "voucher",
        "click_category_id": 21,
        "order_category_ids": "21",
    }
    log += [
        action(
            f"brief{n}",
            2 + n % 2,
            "2024-03-02 12:00:00",
            **conversion_fields if n < 45 else {},
        )
        for n in range(200)
    ]

    users = [
        {"user_id": user_id, **_generate_profile(rng)}
        for user_id in _USER_IDS
        if user_id % 7 not in (1, 6)
    ]
    users.append(
        {"user_id": 1, "age": 30, "professional": "cook", "city": "Avon", "sex": "male"}
    )
    changes = [
        {
            "change_id": change_id,
            "changed_at": _MIDNIGHT
            + timedelta(seconds=rng.choice([-86400, 0, 8999.5, 9000, 9000.5, 90000])),
            "change_type": rng.choice(["insert", "update", "delete", "DELETE"]),
            "user_id": rng.choice([*_USER_IDS, 77, 78]),
            **_generate_profile(rng),
        }
        for change_id in range(70)
    ]
    payloads = [json.dumps(row) for row in log[:600]] + _EDGE_CASE_PAYLOADS
    feed = [
        {
            "message_id": message_id,
            "received_at": _MIDNIGHT + timedelta(minutes=3 * message_id),
            "payload": payload,
        }
        for message_id, payload in enumerate(payloads)
    ]
    tasks = [
        {"task_id": task_id, "task_param": task_param}
        for task_id, task_param in enumerate(_EDGE_CASE_PARAMETERS, 1)
    ]
    feed += rng.sample(feed, 150)

    recovered_rows = [
        row | {"user_id": rng.choice([row["user_id"], -2])}
        for row in rng.sample(log, 60)
    ]
    recovered_rows += _generate_session(rng, "recovered", 2, _MIDNIGHT, 40)
    backfill = [
        row
        | {
            "record_id": record_id,
            "loaded_at": _MIDNIGHT + timedelta(days=8, hours=record_id // 20),
        }
        for record_id, row in enumerate(recovered_rows)
        if row["date"] != "2024-03-09"
    ]
    runs = [
        {
            "run_id": run_id,
            "task_id": rng.randrange(14),
            "started_at": _MIDNIGHT + timedelta(days=8, hours=rng.randrange(-1, 6)),
            "outcome": rng.choice(["done", "done", "Done", "failed", None]),
        }
        for run_id in range(50)
    ]
    return write_dataset(
        data_dir,
        log,
        users,
        tasks,
        feed,
        changes + changes[::9],
        backfill + backfill[::7],
        runs,
    )


def _generate_session(
    rng: random.Random, session_id: str, user_id, event_time: datetime, num_actions: int
) -> list[dict]:
    rows, basket = [], [1]
    for _ in range(num_actions):
        row = action(
            session_id,
            user_id,
            f"{event_time:%Y-%m-%d} {event_time.hour:0{rng.choice('12')}}:{event_time:%M:%S}",
        )
        row["page_id"] = rng.choice([0, 1, 2, 3, 4, None])
        if rng.random() < 0.35:
            row["search_keyword"] = rng.choice(_KEYWORDS)
        if rng.random() < 0.45:
            row["click_category_id"] = rng.choice([*_CATEGORIES, None])
            row["click_product_id"] = rng.choice([*range(25), MAX_BIGINT, None])
        if rng.random() < 0.15:
            basket = rng.choices(range(6), k=rng.randint(1, 4))
            basket = rng.sample(range(90), 70) if rng.random() < 0.02 else basket
            row["order_category_ids"], row["order_product_ids"] = _generate_id_lists(
                rng, basket
            )
        if rng.random() < 0.12:
            row["pay_category_ids"], row["pay_product_ids"] = _generate_id_lists(
                rng, basket[::-1]
            )
        corrupt_values = {
            "action_time": _INVALID_TIMES,
            "date": _INVALID_DATES,
            "session_id": [None, "", session_id.upper()],
            "user_id": [None, None, None, 39],
            "search_keyword": ["🎁" * 255, "long " * 60],
        }
        rows.append(
            row
            | {
                column: rng.choice(values)
                for column, values in corrupt_values.items()
                if rng.random() < 0.03
            }
        )
        event_time += timedelta(
            seconds=rng.choice(
                [0, 0, 0, 1, 1, 1, 2, 3, 5, 29, 60, 300, 600, 1800, 1801]
            )
        )
    return rows


def _generate_id_lists(rng: random.Random, product_ids: list[int]) -> list[str]:
    id_lists = [
        [str(product_id % 9) for product_id in product_ids],
        [str(product_id) for product_id in product_ids],
    ]
    if rng.random() < 0.2:
        rng.choice(id_lists).append(rng.choice(_EDGE_CASE_ID_TOKENS))
    return ["" if rng.random() < 0.03 else ",".join(tokens) for tokens in id_lists]


def _generate_profile(rng: random.Random) -> dict:
    return {
        "username": rng.choice(["ann", "", None]),
        "age": rng.choice([None, -1, 0, 9, 25, 30, 30, 45, 60, 119, 120]),
        "professional": rng.choice(["cook", "cook", "Cook", "", None]),
        "city": rng.choice(["Avon", " Avon", "avon", "*", "", None]),
        "sex": rng.choice(["male", "female", "MALE", "", None]),
    }

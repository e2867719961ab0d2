"""Parse analysis task parameters and group tasks into batches that share log scans."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import prevent_pushdown
from footfall.functions.parsing import (
    id_list,
    integer,
    parse_json_object,
    pad_json_strings,
    quote_json_values,
    text_list,
    valid_date,
)
from footfall.sources.tables import literal_table

BATCH_SIZE = 100

# A log column and a list of filter values. A session must have at least one of the values in that column.
ActionList = tuple[str, tuple[str | int, ...]]

# Maps the front end's JSON keys to column names. Some tasks spell the upper age bound in lower case.
_PARAMETER_KEYS = {
    "startDate": "start_date",
    "endDate": "end_date",
    "startAge": "start_age",
    "endAge": "end_age",
    "endage": "other_end_age",
    "professionals": "professionals",
    "cities": "cities",
    "sex": "sex",
    "keywords": "keywords",
    "categoryIds": "category_ids",
}

_PARAMETER_PARSERS = {
    "start_date": valid_date,
    "end_date": valid_date,
    "start_age": integer,
    "end_age": integer,
    "professionals": text_list,
    "cities": text_list,
    "sex": str,
    "keywords": text_list,
    "category_ids": id_list,
}

_FILTER_COLUMNS = {
    "start_age": "bigint",
    "end_age": "bigint",
    "professionals": "array<string>",
    "cities": "array<string>",
    "wanted_sex": "string",
    "keyword_list": "int",
    "category_list": "int",
}

REJECTION_REASONS = {
    "bad_json": "task_param is not a JSON object whose parameters are arrays",
    "bad_date": "startDate is missing, or a date is not a real yyyy-MM-dd",
    "bad_age": "an age is not an integer",
}


class TaskError(ValueError):
    """Raised when a task does not exist or cannot run."""


def parse_tasks(tasks: DataFrame) -> DataFrame:
    """Parse task parameters into typed columns, with a ``status`` that is ``ok`` or one of ``REJECTION_REASONS``.

    Each value is the first element of its JSON array, or null if empty or missing. Rejected tasks have null parameters.
    """
    names = list(_PARAMETER_KEYS.values())

    def parse_params(json_expr: str) -> str:
        parsed = parse_json_object(json_expr, dict.fromkeys(_PARAMETER_KEYS, "STRING"))
        return f"CAST({parsed} AS STRUCT<{', '.join(f'{name}: STRING' for name in names)}>)"

    is_array = "shape -> shape IS NULL OR startswith(shape, '[')"
    first_element = "text -> nullif(get(from_json(text, 'ARRAY<STRING>'), 0), '')"
    prepared = tasks.selectExpr(
        "task_id",
        f"{pad_json_strings('task_param')} AS padded",
        f"{prevent_pushdown(quote_json_values('task_param', depth=2))} AS quoted",
    )
    structs = prepared.selectExpr(
        "task_id",
        f"{parse_params('quoted')} AS texts",
        f"{parse_params('padded')} AS shapes",
    )
    extracted = structs.selectExpr(
        "task_id",
        f"shapes IS NOT NULL AND forall(array(shapes.*), {is_array}) AS well_formed",
        f"{prevent_pushdown(f'transform(array(texts.*), {first_element})')} AS given",
    )
    raw_exprs = {name: f"given[{index}]" for index, name in enumerate(names)}
    raw_exprs["end_age"] = (
        f"coalesce({raw_exprs['end_age']}, {raw_exprs.pop('other_end_age')})"
    )
    typed_exprs = {
        name: parser(raw_exprs[name]) for name, parser in _PARAMETER_PARSERS.items()
    }

    def is_invalid(name: str) -> str:
        return f"{raw_exprs[name]} IS NOT NULL AND {typed_exprs[name]} IS NULL"

    status = f"""CASE
        WHEN NOT well_formed THEN 'bad_json'
        WHEN {typed_exprs["start_date"]} IS NULL OR {is_invalid("end_date")} THEN 'bad_date'
        WHEN {is_invalid("start_age")} OR {is_invalid("end_age")} THEN 'bad_age'
        ELSE 'ok' END"""
    return extracted.selectExpr("*", f"{status} AS status").selectExpr(
        "task_id",
        "status",
        *(
            f"IF(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in typed_exprs.items()
        ),
    )


class TaskBatch:
    """A batch of runnable tasks (``parse_tasks`` rows) that are processed together, small enough to broadcast.

    Their start and end dates split the calendar into numbered *periods*, each entirely inside or outside any task's
    date range. This lets rows be pre-aggregated per period and then matched to tasks with an equi-join.
    """

    def __init__(self, spark: SparkSession, tasks: Sequence[Row]):
        if len(tasks) > BATCH_SIZE:
            raise ValueError(f"A batch holds at most {BATCH_SIZE} tasks")
        self.spark = spark
        self.ids = [task.task_id for task in tasks]
        self.keywords = sorted(
            {keyword for task in tasks for keyword in task.keywords or ()}
        )
        self.category_ids = sorted(
            {category for task in tasks for category in task.category_ids or ()}
        )
        self.rows = tasks
        # Each period boundary is a date and the operator that matches date strings before it; "<" sorts before "<=".
        self._cuts = sorted(
            {(task.start_date, "<") for task in tasks}
            | {(task.end_date, "<=") for task in tasks if task.end_date}
        )

    @classmethod
    def of_task(cls, tasks: DataFrame, task_id: int) -> TaskBatch:
        """Build a single-task batch from any DataFrame of tasks. Raise ``TaskError`` if it is missing or invalid."""
        task = parse_tasks(tasks.filter(f"task_id = {task_id:d}")).first()
        if task is None:
            raise TaskError(f"There is no task {task_id}")
        if task.status != "ok":
            raise TaskError(
                f"Task {task_id} cannot run: {REJECTION_REASONS[task.status]}"
            )
        return cls(tasks.sparkSession, [task])

    @property
    def fingerprint(self) -> str:
        """A SHA-256 hash that identifies the batch by its tasks and their parameters."""
        return hashlib.sha256(
            ascii([tuple(task) for task in self.rows]).encode()
        ).hexdigest()

    @cached_property
    def action_lists(self) -> list[ActionList]:
        """The distinct keyword and category lists that the tasks filter by."""
        return sorted(
            {
                action_list
                for task in self.rows
                for action_list in _action_lists(task).values()
            }
        )

    @cached_property
    def frame(self) -> DataFrame:
        """One row per task: its id, ``first_period``, ``last_period`` and filters, with ``action_lists`` by index."""
        rows = [
            {
                **task.asDict(),
                "wanted_sex": task.sex,
                "first_period": periods.start,
                "last_period": periods.stop - 1,
            }
            | {
                name: self.action_lists.index(action_list)
                for name, action_list in _action_lists(task).items()
            }
            for task, periods in zip(self.rows, self._periods)
        ]
        schema = {
            "task_id": "bigint",
            "first_period": "int",
            "last_period": "int",
            **_FILTER_COLUMNS,
        }
        return literal_table(self.spark, schema, rows)

    @property
    def spans(self) -> str:
        """A SQL array literal with the first and last period of each distinct date range."""
        pairs = sorted(
            {f"array({periods.start}, {periods.stop - 1})" for periods in self._periods}
        )
        return f"CAST(array({', '.join(pairs)}) AS ARRAY<ARRAY<INT>>)"

    def in_range(self, log: DataFrame) -> DataFrame:
        """Filter to rows in any task's date range and add ``period``. The filter is pushed down to prune partitions."""
        range_predicates = {
            f"date >= '{task.start_date}'"
            + (f" AND date <= '{task.end_date}'" if task.end_date else "")
            for task in self.rows
        }
        predicate = " OR ".join(sorted(range_predicates)) or "false"
        return log.filter(predicate).selectExpr(
            "*", f"{self._period(0, len(self._cuts))} AS period"
        )

    def fan_out(self, df: DataFrame) -> DataFrame:
        """Join each row to every task whose date range covers its ``period``, adding the columns of ``frame``."""
        task_periods = self.frame.filter("first_period <= last_period").selectExpr(
            "*", "explode(sequence(first_period, last_period)) AS period"
        )
        return df.join(F.broadcast(task_periods), "period")

    def covering(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``period`` is within the date range of their ``task_id``."""
        ids_by_period = (
            ", ".join(
                f"{task_id:d}L"
                for task_id, periods in zip(self.ids, self._periods)
                if period in periods
            )
            for period in range(len(self._cuts) + 1)
        )
        id_arrays = ", ".join(
            f"CAST(array({ids}) AS ARRAY<BIGINT>)" for ids in ids_by_period
        )
        return df.filter(f"array_contains(array({id_arrays})[period], task_id)")

    def for_every_task(self, counts: DataFrame) -> DataFrame:
        """Return the counts for every ``task_id`` in the batch, filling missing counts with zero."""
        filled_cols = (
            f"coalesce(`{name}`, 0) AS `{name}`"
            for name in counts.columns
            if name != "task_id"
        )
        return (
            self.frame.select("task_id")
            .join(counts, "task_id", "left")
            .selectExpr("task_id", *filled_cols)
        )

    @cached_property
    def _periods(self) -> list[range]:
        """The periods covered by each task's date range."""
        period_after = {cut: index + 1 for index, cut in enumerate(self._cuts)} | {
            (None, "<="): len(self._cuts) + 1
        }
        return [
            range(period_after[task.start_date, "<"], period_after[task.end_date, "<="])
            for task in self.rows
        ]

    def _period(self, low: int, high: int) -> str:
        """Build a SQL binary search for the period of ``date``, which must be between ``low`` and ``high``."""
        if low == high:
            return str(low)
        middle = (low + high) // 2
        boundary, operator = self._cuts[middle]
        return f"IF(date {operator} '{boundary}', {self._period(low, middle)}, {self._period(middle + 1, high)})"


def _action_lists(task: Row) -> dict[str, ActionList]:
    """Return the task's non-null keyword and category lists, keyed by their column in ``TaskBatch.frame``."""
    filters = {
        "keyword_list": ("search_keyword", task.keywords),
        "category_list": ("click_category_id", task.category_ids),
    }
    return {
        name: (column, tuple(sorted(values)))
        for name, (column, values) in filters.items()
        if values is not None
    }


def iter_task_batches(tasks: DataFrame, size: int = BATCH_SIZE) -> Iterator[TaskBatch]:
    """Yield runnable tasks in batches of up to ``size``, ordered by id. Yield one empty batch if there are none."""
    runnable = parse_tasks(tasks).filter("status = 'ok'")
    page = runnable.orderBy("task_id").limit(size + 1).collect()
    while len(page) > size:
        yield TaskBatch(tasks.sparkSession, page[:size])
        page = (
            runnable.filter(f"task_id >= {page[size].task_id}")
            .orderBy("task_id")
            .limit(size + 1)
            .collect()
        )
    yield TaskBatch(tasks.sparkSession, page)

"""The dataflow of session analysis, for one batch of tasks."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce, wraps
from threading import Lock

from pyspark.sql import DataFrame

from footfall.functions.bands import BUCKETS
from footfall.functions.columns import totals
from footfall.functions.kinds import HAS_SESSION, IS_CLICK, IS_ORDER, IS_PAYMENT
from footfall.operators import categories, cohorts, distribution, sampling
from footfall.operators.actions import parse_log
from footfall.operators.joins import estimate_size_bytes, lookup_join
from footfall.operators.tasks import TaskBatch, iter_task_batches
from footfall.sources import results
from footfall.sources.results import TaskTable
from footfall.sources.schemas import PROFILE_COLUMNS
from footfall.sources.shop import Shop
from footfall.sources.staging import Materializer, stage


@dataclass(frozen=True)
class ReportSettings:
    """The sizes of a task's reports, and the seed of its sample."""

    sample_size: int = 100
    seed: int = sampling.DEFAULT_SEED
    top_categories: int = categories.TOP_LIMIT
    top_sessions: int = categories.TOP_LIMIT


DEFAULT_SETTINGS = ReportSettings()

# A fetched row is repeated for every task and category that chose its session, so a Spark task takes only a few.
_FETCHED_BYTES_PER_TASK = 256 << 10


def _computed_once(compute: Callable[[Analysis], DataFrame]) -> property:
    """A property that is computed on first use. Threads that ask meanwhile wait for it."""

    @wraps(compute)
    def get(analysis: Analysis) -> DataFrame:
        lock, found = analysis._results.setdefault(compute.__name__, (Lock(), []))
        with lock:
            if not found:
                found.append(compute(analysis))
        return found[0]

    return property(get)


@dataclass(frozen=True)
class Analysis:
    """Every intermediate and final result of a batch of tasks, each with a ``task_id`` column.

    Nothing is computed until it is asked for. What several of the wanted ``tables`` build on is stored with ``keep``,
    so all tables show the same cohort, draw and rankings. Together they scan the log three times: to form the cohort,
    to count its categories, and to fetch the actions of the sampled and top sessions.
    """

    shop: Shop
    tasks: TaskBatch
    settings: ReportSettings = DEFAULT_SETTINGS
    tables: Collection[TaskTable] = results.ALL_PARTS
    keep: Materializer = stage
    _results: dict = field(default_factory=dict, init=False, repr=False)

    def screened_sessions(self, **counts: str) -> DataFrame:
        return cohorts.evaluate_session_filters(
            self.shop.log, self.shop.users, self.tasks, self.keep, **counts
        )

    def members(self, filters: tuple[str, ...] = cohorts.FILTERS) -> DataFrame:
        """The known sessions that pass some or all filters, not stored, for a result that reads them only once."""
        return cohorts.select_cohort(self.screened_sessions(), filters)

    def members_with_profiles(
        self, filters: tuple[str, ...] = cohorts.FILTERS
    ) -> DataFrame:
        return cohorts.select_cohort(self.screened_sessions(), filters, PROFILE_COLUMNS)

    @_computed_once
    def cohort(self) -> DataFrame:
        return self.keep(self.members())

    def cohort_rows(self) -> DataFrame:
        """All raw log rows of the cohort's sessions, also those that matched no filter."""
        return cohorts.get_session_rows(self.shop.log, self.cohort, self.tasks)

    def band_counts(self) -> DataFrame:
        return self.tasks.for_every_task(
            distribution.count_bands(self._cohort_to_read_once(), ["task_id"])
        )

    def statistics(self) -> DataFrame:
        return distribution.compute_band_ratios(self.band_counts())

    def statistics_by_label(self) -> DataFrame:
        """The statistics as they are stored, with the bare band labels as column names."""
        return self.statistics().withColumnsRenamed(
            {f"{band.name}_ratio": band.label for band in BUCKETS}
        )

    @_computed_once
    def drawn_sessions(self) -> DataFrame:
        # A task has no more hours with a quota than its sample has sessions.
        keep = partial(self._stage_per_task, rows_per_task=self.settings.sample_size)
        return keep(
            sampling.draw_cohort_sample(
                self.cohort, self.settings.sample_size, self.settings.seed, keep
            )
        )

    def sample_details(self) -> DataFrame:
        return cohorts.get_session_rows(
            self._fetched_rows, self.drawn_sessions, self.tasks
        )

    def sample(self) -> DataFrame:
        return sampling.format_sample(self.drawn_sessions, self.sample_details())

    def category_counts(self) -> DataFrame:
        counts = cohorts.explode_by_task(self._activity, self.tasks).groupBy(
            "task_id", "category_id"
        )
        return counts.agg(*totals(*categories.CATEGORY_COUNTS))

    @_computed_once
    def top_categories(self) -> DataFrame:
        best = categories.select_top_categories(
            self.category_counts(), ["task_id"], self.settings.top_categories
        )
        return self._stage_per_task(best, self.settings.top_categories)

    def top_category_clicks(self) -> DataFrame:
        """Clicks per top category and cohort session. Other categories are dropped before any shuffle."""
        wanted = self.top_categories.select("task_id", "category_id")
        clicks = cohorts.explode_by_task(
            self._activity.filter("click_count > 0"), self.tasks
        )
        of_tasks = lookup_join(clicks, wanted, wanted.columns, "left_semi")
        return of_tasks.groupBy("task_id", "category_id", "session_id").agg(
            *totals("click_count")
        )

    @_computed_once
    def top_sessions(self) -> DataFrame:
        best = categories.best_sessions(
            self.top_category_clicks(), ["task_id"], self.settings.top_sessions
        )
        return self._stage_per_task(
            best, self.settings.top_categories * self.settings.top_sessions
        )

    def top_details(self) -> DataFrame:
        """The rows of the top sessions, once for every category in which a session ranks."""
        return cohorts.get_session_rows(
            self._fetched_rows, self.top_sessions, self.tasks
        )

    def rows_of(self, table: TaskTable) -> DataFrame:
        """What these tasks store in one of the result tables."""
        sources = {
            results.STATS: self.statistics_by_label,
            results.SAMPLE: self.sample,
            results.TOP_CATEGORIES: lambda: self.top_categories,
            results.TOP_SESSIONS: lambda: self.top_sessions,
            results.SAMPLE_DETAILS: self.sample_details,
            results.TOP_DETAILS: self.top_details,
            results.DETAILS: lambda: self.sample_details().unionByName(
                self.top_details()
            ),
        }
        return table.shape(sources[table]())

    def _wanted(self, *tables: TaskTable) -> int:
        return sum(table in self.tables for table in tables)

    def _cohort_to_read_once(self) -> DataFrame:
        return self.cohort if len(self.tables) > 1 else self.members()

    @_computed_once
    def _activity(self) -> DataFrame:
        """Category counts per cohort session and period. They are joined to the cohort once, for both rankings.

        Counting comes first, so even an endless session brings at most the catalogue per period to the join.
        """
        touching = self.shop.log.filter(
            f"{HAS_SESSION} AND ({IS_CLICK} OR {IS_ORDER} OR {IS_PAYMENT})"
        )
        counts = categories.count_categories(
            parse_log(self.tasks.in_range(touching)), ["session_id", "period"]
        )
        activity = cohorts.with_memberships(counts, self._cohort_to_read_once())
        return (
            self.keep(activity)
            if self._wanted(results.TOP_SESSIONS, results.TOP_DETAILS)
            else activity
        )

    @_computed_once
    def _fetched_rows(self) -> DataFrame:
        """What the detail tables read: the log itself if only one does, else its rows of the chosen sessions."""
        if (
            self._wanted(results.SAMPLE, results.SAMPLE_DETAILS, results.TOP_DETAILS)
            < 2
        ):
            return self.shop.log
        chosen = self.drawn_sessions.select("session_id")
        if self._wanted(results.TOP_DETAILS):
            chosen = chosen.union(self.top_sessions.select("session_id"))
        rows = lookup_join(
            self.tasks.in_range(self.shop.log), chosen, ["session_id"], "left_semi"
        )
        fetched = self.keep(rows.selectExpr(*self.shop.log.columns))
        pieces = estimate_size_bytes(fetched) // _FETCHED_BYTES_PER_TASK
        return (
            fetched.repartition(pieces, "session_id", "action_time")
            if pieces > 1
            else fetched
        )

    def _stage_per_task(self, frame: DataFrame, rows_per_task: int) -> DataFrame:
        return stage(frame, max_rows=rows_per_task * len(self.tasks.ids))


def iter_analyses(
    shop: Shop,
    settings: ReportSettings = DEFAULT_SETTINGS,
    tables: Collection[TaskTable] = results.ALL_PARTS,
) -> Iterator[Analysis]:
    """The analysis of every batch of the shop's runnable tasks."""
    return (
        Analysis(shop, batch, settings, tables)
        for batch in iter_task_batches(shop.tasks)
    )


def for_all_tasks(
    shop: Shop,
    result: Callable[[Analysis], DataFrame],
    towards: TaskTable | None = None,
) -> DataFrame:
    """One result of the analysis, for all runnable tasks. Naming the table that it leads to spares needless work."""
    batches = iter_analyses(shop, tables=[towards] if towards else results.ALL_PARTS)
    return reduce(DataFrame.unionByName, map(result, batches))

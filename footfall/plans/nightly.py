"""Nightly pipeline: ingest queued actions, deduplicate, apply account changes, rerun every task, and publish.

Each version of the inputs produces one snapshot (``edition``). Every stage writes to new folders and commits to a
journal on completion, so a restart resumes after the last completed stage. A single commit then publishes the log,
the users and the results atomically.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns
from footfall.operators.categories import CATEGORY_COUNTS, select_top_categories
from footfall.operators.tasks import parse_tasks
from footfall.plans import runs
from footfall.sources import results, schemas
from footfall.sources.folders import Folder, ManagedFolder, scratch_folder
from footfall.sources.listing import fingerprint
from footfall.sources.results import ResultStore
from footfall.sources.shop import Shop, read_table
from footfall.sources.sizing import bounded_tasks
from footfall.sources.staging import staged
from footfall.sources.tables import COMPRESSION_CODEC, create_table, read_or_empty
from footfall.sources.versioned import CommitLog
from footfall.streaming.feed import RECEIPT_DATE, decode
from footfall.upkeep import accounts, quality

REFRESH_METRICS = ("landed_rows", "copy_rows", "erased_rows", "log_rows", "user_rows")

_INPUTS = (
    schemas.LOG,
    schemas.FEED,
    schemas.USERS,
    schemas.USER_CHANGES,
    schemas.TASKS,
)
_LOG = schemas.INPUT_TABLES[schemas.LOG]
_REJECTED_COLUMNS = {**schemas.INPUT_TABLES[schemas.FEED], "reason": "string"}


class RefreshError(RuntimeError):
    """Raised when the refreshed tables fail reconciliation and are not published."""


class PublishedSnapshot:
    """The latest published tables as of the time this snapshot was opened, unaffected by later publishes."""

    def __init__(self, folder: Folder):
        commit = CommitLog(folder / "_published").note
        if not commit:
            raise FileNotFoundError(f"Nothing has been published in {folder.path}")
        locations = {
            stage: folder / commit["edition"] / name
            for stage, name in commit["places"].items()
        }
        self.figures: dict[str, int] = commit["figures"]
        self.results = ResultStore(folder / commit["edition"] / "results")
        self.log = read_table(folder.spark, locations["tables"].path, schemas.LOG)
        self.users = read_table(folder.spark, locations["tables"].path, schemas.USERS)
        self.rejected_messages = read_or_empty(locations["rejected"], _REJECTED_COLUMNS)

    def rejected_tasks(self) -> DataFrame:
        """Return the ``task_id`` and ``reason`` of every rejected task."""
        return (
            runs.read_journal(self.results)
            .filter("outcome = 'rejected'")
            .drop("outcome")
        )

    def overview(self) -> DataFrame:
        """Return each task's top categories with the ``REFRESH_METRICS``. A task with none gets one row with rank 0."""
        top_categories = select_top_categories(
            self.results.read(results.TOP_CATEGORIES), ["task_id"]
        )
        sessions = self.results.read(results.TOP_SESSIONS).groupBy(
            "task_id", "category_id"
        )
        count_cols = [*CATEGORY_COUNTS, "top_session_clicks"]
        return (
            top_categories.join(
                sessions.agg(*named_columns(top_session_clicks="sum(click_count)")),
                ["task_id", "category_id"],
                "left",
            )
            .join(self.results.read(results.STATS), "task_id", "right")
            .fillna(0, ["category_rank", *count_cols])
            .select(
                "task_id", "category_rank", "category_id", *count_cols, "session_count"
            )
            .select(
                "*",
                *named_columns(
                    **{name: f"{self.figures[name]:d}L" for name in REFRESH_METRICS}
                ),
            )
        )


class NightlyRefresh:
    """Builds snapshots in ``folder`` from a folder of input tables, without modifying the inputs."""

    def __init__(self, data_dir: str, folder: Folder):
        self._spark = folder.spark
        self._data_dir = data_dir
        self._folder = folder
        self._journal = CommitLog(folder / "_journal")
        self._written: dict[str, ManagedFolder] = {}

    def run(self) -> PublishedSnapshot:
        """Build and publish a snapshot of the current inputs, unless they are unchanged since the last publish."""
        input_fingerprint = fingerprint(self._spark, self._data_dir, _INPUTS)
        publish_log = CommitLog(self._folder / "_published")
        if publish_log.note.get("inputs") == input_fingerprint:
            return PublishedSnapshot(self._folder)
        if self._journal.note.get("inputs") != input_fingerprint:
            self._journal.record(
                inputs=input_fingerprint,
                edition=f"edition-{uuid.uuid4().hex}",
                places={},
                figures={},
            )

        inputs = Shop.in_folder(self._spark, self._data_dir)
        with bounded_tasks(inputs.log):
            self._stage(["landed", "rejected"], self._land, inputs)
            self._stage(["distinct"], self._drop_copies, inputs)
            self._stage(["tables"], self._update_accounts, inputs)
            refreshed = Shop.in_folder(
                self._spark, self._place("tables").path
            ).with_tasks(inputs.tasks)
            # The task queue tracks progress per batch in its own journal.
            outcomes = runs.run_queue(refreshed, ResultStore(self._edition / "results"))

        self._verify(inputs, refreshed, outcomes)
        publish_log.record(**self._journal.note)
        # These intermediate outputs still contain rows from closed accounts.
        for name in self._written.keys() & {"landed", "distinct"}:
            self._written.pop(name).remove()
        return PublishedSnapshot(self._folder)

    def _land(
        self, inputs: Shop, landing_dir: Folder, rejected_dir: Folder
    ) -> dict[str, int]:
        with staged(decode(inputs.feed.distinct()), COMPRESSION_CODEC) as messages:
            create_table(
                messages.filter("reason IS NOT NULL").select(*_REJECTED_COLUMNS),
                rejected_dir,
            )
            actions = messages.filter("reason IS NULL").select(
                *named_columns(date=RECEIPT_DATE), *schemas.ACTION_COLUMNS
            )
            return {
                "landed_rows": create_table(
                    actions, landing_dir, codec=COMPRESSION_CODEC
                ).count()
            }

    def _drop_copies(self, inputs: Shop, output_dir: Folder) -> dict[str, int]:
        combined_log = inputs.log.unionByName(
            read_or_empty(self._place("landed"), _LOG)
        )
        deduplicated = create_table(
            quality.without_copies(combined_log, counted=True),
            output_dir,
            codec=COMPRESSION_CODEC,
        )
        return (
            deduplicated.select(*named_columns(copy_rows="coalesce(sum(copies), 0)"))
            .first()
            .asDict()
        )

    def _update_accounts(self, inputs: Shop, output_dir: Folder) -> dict[str, int]:
        with scratch_folder(self._spark) as scratch:
            table = accounts.UserTable(scratch, inputs.users)
            table.apply(inputs.user_changes)
            log = read_or_empty(self._place("distinct"), _LOG)
            users = table.read().select(*schemas.USER_COLUMNS)
            erasure_counts = accounts.erase(log, users, inputs.user_changes, output_dir)
        return (
            erasure_counts.select(
                *named_columns(erased_rows="coalesce(sum(erased_rows), 0)")
            )
            .first()
            .asDict()
        )

    def _verify(self, inputs: Shop, refreshed: Shop, outcomes: DataFrame) -> None:
        """Reconcile the refreshed tables' row counts with the inputs and the stage metrics before publishing."""
        metrics = self._journal.note["figures"]
        metrics = metrics | {
            "log_rows": refreshed.log.count(),
            "user_rows": refreshed.users.count(),
        }
        message_count = (
            metrics["landed_rows"]
            + read_or_empty(self._place("rejected"), _REJECTED_COLUMNS).count()
        )
        net_added_rows = (
            metrics["landed_rows"] - metrics["copy_rows"] - metrics["erased_rows"]
        )
        user_ids = (
            refreshed.log.select("user_id")
            .union(refreshed.users.select("user_id"))
            .distinct()
        )
        checks = {
            "messages": (
                message_count,
                inputs.feed.select("message_id").distinct().count(),
            ),
            "log rows": (metrics["log_rows"], inputs.log.count() + net_added_rows),
            "users": (
                metrics["user_rows"],
                accounts.get_open_accounts(inputs.users, inputs.user_changes).count(),
            ),
            "closed accounts": (
                user_ids.join(
                    accounts.get_closed_accounts(inputs.user_changes), "user_id"
                ).count(),
                0,
            ),
            "done tasks": (
                outcomes.filter("outcome = 'done'").count(),
                parse_tasks(inputs.tasks).filter("status = 'ok'").count(),
            ),
        }
        for label, (actual, expected) in checks.items():
            if actual != expected:
                raise RefreshError(
                    f"There are {actual} {label} instead of {expected} in {self._edition.path}"
                )
        self._journal.record(**self._journal.note | {"figures": metrics})

    def _stage(
        self, outputs: list[str], build: Callable[..., dict[str, int]], inputs: Shop
    ) -> None:
        """Run ``build`` with a new folder per output and commit its metrics, unless the stage is already in the journal."""
        commit = self._journal.note
        if outputs[0] not in commit["places"]:
            folders = {name: ManagedFolder(self._edition, name) for name in outputs}
            metrics = commit["figures"] | build(inputs, *folders.values())
            locations = commit["places"] | {
                name: folder.name for name, folder in folders.items()
            }
            self._journal.record(**commit | {"places": locations, "figures": metrics})
            self._written |= folders

    @property
    def _edition(self) -> Folder:
        return self._folder / self._journal.note["edition"]

    def _place(self, output: str) -> Folder:
        return self._edition / self._journal.note["places"][output]

"""Streaming ingestion from the message queue into the action log."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.functions.parsing import parse_json_object, quote_json_values
from footfall.sources import schemas
from footfall.sources.schemas import ACTION_COLUMNS
from footfall.sources.tables import replace_partitions, read_or_empty
from footfall.streaming.live import LiveTable

RECEIPT_DATE = "CAST(CAST(received_at AS DATE) AS STRING)"

_MESSAGE_COLUMNS = schemas.INPUT_TABLES[schemas.FEED]
# Matches the start of a JSON value that Spark might normalize. Only matching payloads are parsed a second time.
_NORMALIZED_JSON_VALUE_PATTERN = r":\s*+([\[{]|-0|-?[0-9]++[.eE])"


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``message_id``, regardless of how often or how late a message is redelivered.

    Streaming deduplication shuffles every row to the task that holds the state for its ID. Duplicates within each
    Arrow batch are dropped first, so that a burst of redeliveries does not skew the shuffle onto one task.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["message_id"].to_numpy(), return_index=True)[1]
            )

    return messages.mapInArrow(
        deduplicate_within_batches, messages.schema
    ).dropDuplicates(["message_id"])


def decode(messages: DataFrame) -> DataFrame:
    """Parse each payload into action columns and add a rejection ``reason``, which is null for valid messages.

    A payload must be a single JSON object whose ID fields are missing, null or 64-bit integers. String fields are not
    validated, and non-string values in them are preserved verbatim.
    """
    id_columns = [
        name for name, data_type in ACTION_COLUMNS.items() if data_type == "bigint"
    ]
    field_types = {
        name: "VARIANT" if name in id_columns else "STRING" for name in ACTION_COLUMNS
    }
    type_checks = " ".join(
        f"WHEN schema_of_variant(action.{name}) NOT IN ('BIGINT', 'VOID') THEN '{name} is not a 64-bit integer'"
        for name in id_columns
    )
    strings_expr = parse_json_object(
        "quoted", {name: "STRING" for name in ACTION_COLUMNS if name not in id_columns}
    )
    verbatim_expr = f"transform(array({quote_json_values('payload', depth=1)}), quoted -> {strings_expr})[0]"
    parse_exprs = f"{parse_json_object('payload', field_types)}, IF(payload RLIKE r'{_NORMALIZED_JSON_VALUE_PATTERN}', {verbatim_expr}, NULL)"
    # Parse inside a generator so that the payload is not parsed again for every field reference.
    parsed_df = messages.selectExpr(
        "*", f"inline(array(struct({parse_exprs}))) AS (action, texts)"
    )
    return parsed_df.selectExpr(
        *_MESSAGE_COLUMNS,
        f"CASE WHEN action IS NULL THEN 'payload is not one JSON object' {type_checks} END AS reason",
        *(f"try_cast(action.{name} AS BIGINT) AS {name}" for name in id_columns),
        *(
            f"coalesce(texts.{name}, action.{name}) AS {name}"
            for name in ACTION_COLUMNS
            if name not in id_columns
        ),
    )


class FeedIngest(LiveTable):
    """Exactly-once ingestion that writes valid messages to ``log`` and invalid ones unchanged to ``quarantine``.

    Both tables are partitioned by receipt date and then by batch ID, so a replayed batch overwrites its own files.
    """

    _LAYOUT = {"date": "string", "batch": "bigint"}
    _LOG = {"message_id": "bigint", **ACTION_COLUMNS, **_LAYOUT}
    _QUARANTINE = {**_MESSAGE_COLUMNS, "reason": "string", **_LAYOUT}

    def changes(self, stream: DataFrame) -> DataFrame:
        return decode(deduplicate_messages(stream))

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        batch_df = updates.selectExpr(
            "*", f"{RECEIPT_DATE} AS date", f"{batch_id}L AS batch"
        )
        accepted_df = batch_df.filter("reason IS NULL")
        rejected_df = batch_df.filter("reason IS NOT NULL")
        replace_partitions(
            accepted_df.select(*self._LOG), self.folder / "log", *self._LAYOUT
        )
        replace_partitions(
            rejected_df.select(*self._QUARANTINE),
            self.folder / "quarantine",
            *self._LAYOUT,
        )

    def read(self) -> DataFrame:
        """Return one row per message, with the action columns populated for accepted messages."""
        common_columns = ("message_id", "date AS load_date")
        log = read_or_empty(self.folder / "log", self._LOG).selectExpr(
            *common_columns, "true AS accepted", *ACTION_COLUMNS
        )
        quarantine = read_or_empty(self.folder / "quarantine", self._QUARANTINE)
        return log.unionByName(
            quarantine.selectExpr(*common_columns, "false AS accepted"),
            allowMissingColumns=True,
        )

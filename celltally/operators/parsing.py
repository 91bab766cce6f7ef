"""Parse raw messages into typed usage records, for both streaming and batch input."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions import payload
from celltally.schemas import MESSAGE_KEY, RECORD_SCHEMA
from celltally.sources.snapshot import read_messages

_RECORD_FIELDS = (
    f"struct<{', '.join(f'{name}: variant' for name in RECORD_SCHEMA.names)}>"
)


def _evaluate_once(**columns: Column) -> Column:
    """Wrap the columns in a single-row generator so they are evaluated only once.

    Catalyst inlines a regular column's expression into every filter that uses it, and each copy
    would parse the message again. Generator output is not inlined.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def _field_steps(source: Column, target_type: str) -> list[Column]:
    return [
        _evaluate_once(envelope=payload.parse_envelope(source)),
        _evaluate_once(
            fields=payload.unwrap_envelope(F.col("envelope"), source, target_type)
        ),
    ]


@cache
def _record_steps() -> list[Column]:
    tokens, fields = F.col("pieces"), F.col("fields")
    is_simple = tokens.isNotNull()
    typed_record = payload.to_typed_record(fields, F.col("value"))
    record = F.when(is_simple, payload.parse_simple_record(tokens)).otherwise(
        typed_record
    )
    return [
        _evaluate_once(pieces=payload.split_simple_payload(F.col("value"))),
        *_field_steps(F.when(~is_simple, F.col("value")), _RECORD_FIELDS),
        _evaluate_once(record=record, is_object=is_simple | fields.isNotNull()),
    ]


def _apply_steps(messages: DataFrame, steps: list[Column]) -> DataFrame:
    for step in steps:
        messages = messages.select("*", step)
    return messages


def with_fields(messages: DataFrame) -> DataFrame:
    """Add `fields`: the payload as a map of VARIANTs, or null if it is not a JSON object."""
    return _apply_steps(
        messages, _field_steps(F.col("value"), "map<string, variant>")
    ).drop("envelope")


def parse_messages(messages: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` followed by each message's parsed fields. Unparseable fields are null."""
    return _apply_steps(messages, _record_steps()).select(*keep_cols, "record.*")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add each message's parsed fields and its first rejection `reason` (null if valid)."""
    reason = F.when(F.col("value").isNull() | (F.length("value") == 0), "no_payload")
    reason = reason.when(~F.col("is_object"), "not_an_object")
    for name in RECORD_SCHEMA.names:
        reason = reason.when(F.col(f"record.{name}").isNull(), f"bad_{name}")
    parsed = _apply_steps(messages, _record_steps())
    return parsed.select(*messages.columns, "record.*", reason.alias("reason"))


def parse_telemetry(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse every message in the snapshot into a typed record, keyed by partition and offset."""
    return parse_messages(read_messages(spark, snapshot), *MESSAGE_KEY)

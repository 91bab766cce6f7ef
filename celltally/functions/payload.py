"""Strict parsing of JSON payloads.

`from_json` is too permissive for billing data: it coerces `true` or a nested object to a user id,
accepts "2022" as a timestamp and ignores anything after the first value. Payloads are therefore
parsed into a VARIANT, which preserves each field's JSON type. That is the most expensive step in
every stream, so simple payloads (over 90%) take a fast path that splits on quotes instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltally.functions.time import HORIZON

_LOCAL_TIME = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Excludes quotes, backslashes, control characters and U+FFFD (the replacement for invalid UTF-8).
# The JVM matches these ranges several times faster than the equivalent negated character class.
_SIMPLE_STRING_PATTERN = r'"[ !#-\[\]-\x{FFFC}]*+"'
_SIMPLE_PAYLOAD_PATTERN = (
    rf'\A\{{"timestamp":(?:"{_LOCAL_TIME}{_ZONE}?"|[1-9]\d{{0,10}}),'
    rf'"id":{_SIMPLE_STRING_PATTERN},"antenna_id":{_SIMPLE_STRING_PATTERN},'
    rf'"bytes":-?(?:0|[1-9]\d{{0,17}}),"app":{_SIMPLE_STRING_PATTERN}\}}\z'
)

# Type names from `schema_of_variant` for strings, 64-bit integers and all other numbers.
_STRING_TYPE = "STRING"
_INTEGER_TYPE = "BIGINT"
_OTHER_NUMBER_TYPES = "^(DECIMAL|DOUBLE)"


def split_simple_payload(payload: Column) -> Column:
    """Split a payload on quotes. Return null unless it has five correctly typed fields in order."""
    text = payload.cast("string")
    return F.when(text.rlike(_SIMPLE_PAYLOAD_PATTERN), F.split(text, '"'))


def parse_simple_record(tokens: Column) -> Column:
    """Build a record struct from the tokens returned by `split_simple_payload`.

    Tokens are indexed from the end because the timestamp is quoted only when it is a string.
    """

    def get_string(position: int) -> Column:
        return F.element_at(tokens, -position)

    def get_integer(position: int) -> Column:
        return F.btrim(get_string(position), F.lit(":,")).cast("bigint")

    timestamp = F.when(get_string(15) == ",", _parse_iso_timestamp(get_string(16)))
    return F.struct(
        timestamp.otherwise(F.timestamp_seconds(get_integer(15))).alias("timestamp"),
        get_string(12).alias("id"),
        get_string(8).alias("antenna_id"),
        get_integer(5).alias("bytes"),
        get_string(2).alias("app"),
    )


def parse_envelope(payload: Column) -> Column:
    """Parse UTF-8 bytes wrapped in the JSON array `[payload, sentinel]`; null if malformed.

    The parser stops after the first value. The array forces it to read through to the sentinel, so
    trailing text and concatenated messages are detected. The sentinel is the payload's own MD5
    hash, so a payload cannot spoof it.
    """
    text = F.try_validate_utf8(payload.cast("string"))
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), F.md5(payload), F.lit('"]'))
    )


def unwrap_envelope(envelope: Column, payload: Column, target_type: str) -> Column:
    """Extract the payload as a struct or map of VARIANTs; null unless it is a single JSON object."""
    sentinel_matches = F.try_variant_get(envelope, "$[1]", "string") == F.md5(payload)
    return F.when(sentinel_matches, F.try_variant_get(envelope, "$[0]", target_type))


def to_typed_record(fields: Column, payload: Column) -> Column:
    """Convert a struct of VARIANTs to a typed record. Fields of the wrong JSON type become null."""
    return F.struct(
        _as_timestamp(fields["timestamp"]).alias("timestamp"),
        _as_text(fields, "id", payload).alias("id"),
        _as_text(fields, "antenna_id", payload).alias("antenna_id"),
        _as_integer(fields["bytes"]).alias("bytes"),
        _as_text(fields, "app", payload).alias("app"),
    )


def json_type(value: Column) -> Column:
    """Return a VARIANT's JSON type: string, number, boolean, null, array or object."""
    sql_type = F.schema_of_variant(value)
    return (
        F.when(sql_type.isNull() | (sql_type == "VOID"), "null")
        .when(sql_type == _STRING_TYPE, "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def integer_part(value: Column) -> Column:
    """Return the integer part (up to 15 digits) of a VARIANT number or plain decimal string."""
    digits = F.regexp_extract(value.try_cast("string"), r"\A(-?\d{1,15})(\.\d+)?\z", 1)
    truncated = value.try_cast("bigint")
    is_number = (json_type(value) == "number") & truncated.between(
        1 - 10**15, 10**15 - 1
    )
    return F.when(is_number, truncated).otherwise(digits.try_cast("bigint"))


def _as_text(fields: Column, name: str, payload: Column) -> Column:
    """Return a JSON string or integer field as a string.

    Large integers are read from the raw payload because a VARIANT keeps only 38 digits.
    """
    sql_type = F.schema_of_variant(fields[name])
    raw_value = F.get_json_object(payload.cast("string"), f"$.{name}")
    digits = F.regexp_substr(raw_value, F.lit(r"\A-?\d+\z"))
    text = F.when(
        sql_type.isin(_STRING_TYPE, _INTEGER_TYPE), fields[name].try_cast("string")
    )
    return text.when(sql_type.rlike(_OTHER_NUMBER_TYPES), digits)


def _as_integer(value: Column) -> Column:
    """Cast a JSON integer that fits in 64 bits. Fractions and quoted numbers become null."""
    return F.when(F.schema_of_variant(value) == _INTEGER_TYPE, value.try_cast("bigint"))


def _as_timestamp(value: Column) -> Column:
    """Parse a timestamp from an ISO string or integer epoch seconds."""
    text = value.try_cast("string")
    seconds = _as_integer(value)
    timestamp = F.when(
        text.rlike(rf"\A{_LOCAL_TIME}{_ZONE}?\z"), _parse_iso_timestamp(text)
    )
    return timestamp.when(
        seconds.between(-HORIZON, HORIZON), F.timestamp_seconds(seconds)
    )


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp as UTC unless it has an offset, ignoring the session time zone."""
    is_naive = text.rlike(rf"\A{_LOCAL_TIME}\z")
    return (
        F.when(is_naive, F.concat(text, F.lit("Z")))
        .otherwise(text)
        .try_cast("timestamp")
    )

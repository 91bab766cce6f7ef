"""Test message parsing with synthetic payloads, many of them deliberately malformed."""

from hashlib import md5
from random import Random

from celltally import schemas
from celltally.operators.parsing import parse_messages, validate_messages
from celltally.sources.topic import Topic, as_messages
from tests.support.rows import Record, at, make_df, record, collect_tuples
from tests.support.streams import message, payload

VALID_RECORD = record("10:00:01", 5)
NULL_RECORD = Record(None, None, None, None, None)


def payload_with_field(field: str, raw_json: str) -> bytes:
    """Return the payload of `VALID_RECORD` with `field` set to `raw_json`."""
    fields = {
        "timestamp": "1666519201",
        "id": '"u1"',
        "antenna_id": '"A"',
        "bytes": "5",
    }
    fields = {**fields, "app": '"chat"', field: raw_json}
    return (
        "{" + ",".join(f'"{key}":{value}' for key, value in fields.items()) + "}"
    ).encode()


def make_messages_df(payloads):
    return make_df(
        schemas.MESSAGE_SCHEMA,
        (message(*offset_and_payload) for offset_and_payload in enumerate(payloads)),
    )


def parse_payloads(payloads) -> dict:
    rows = collect_tuples(parse_messages(make_messages_df(payloads), "value"))
    return {value: Record(*fields) for value, *fields in rows}


def assert_field_parses(field: str, cases: dict) -> None:
    """Assert that each JSON value parses as expected, with and without a leading payload space."""
    expected = {
        padding
        + payload_with_field(field, raw_json): VALID_RECORD._replace(**{field: value})
        for raw_json, value in cases.items()
        for padding in (b"", b" ")
    }
    assert parse_payloads(expected) == expected


def test_timestamp_parsing():
    equivalent_timestamps = [
        '"2022-10-23T10:00:01Z"',
        '"2022-10-23 10:00:01"',
        '"2022-10-23T12:00:01+02:00"',
        '"2022-10-23 06:30:01.000-0330"',
        '"2022-10-23T11:00:01+01"',
    ]
    invalid = ['"soon"', '"now"', '"2022"', '"2022-02-30T10:00:00Z"']
    invalid += ["true", "null", "1.5", "{}"]
    cases = {
        '"2022-10-23T10:00:01.123456789"': at("10:00:01.123456"),
        "0": at("1970-01-01"),
        "-1": at("1969-12-31T23:59:59"),
        "9223372036854775807": None,
        '"1666519201"': None,
    }
    cases |= dict.fromkeys(
        equivalent_timestamps, VALID_RECORD.timestamp
    ) | dict.fromkeys(invalid)
    assert_field_parses("timestamp", cases)


def test_parses_epoch_seconds_outside_four_digit_year_range():
    epoch_seconds = [-70_000_000_000, 1_666_519_201_000]
    parsed_df = parse_messages(
        make_messages_df(
            payload_with_field("timestamp", str(ts)) for ts in epoch_seconds
        )
    )
    assert collect_tuples(parsed_df.selectExpr("unix_seconds(timestamp)")) == [
        (ts,) for ts in epoch_seconds
    ]


def test_bytes_field_accepts_only_64_bit_integers():
    cases = {str(size): size for size in (0, -7, 5_000_000_000, 2**63 - 1, -(2**63))}
    cases |= dict.fromkeys(
        [str(2**63), "5.5", "5.0", "1e3", '"12"', '"many"', "true", "[5]"]
    )
    assert_field_parses("bytes", cases)


def test_strings_are_unescaped_but_not_normalized():
    cases = {
        '" U1 "': " U1 ",
        '""': "",
        r'"a\"b\tc"': 'a"b\tc',
        '"😀,:{}"': "😀,:{}",
        "7": "7",
    }
    cases |= {
        digits: digits for digits in ("123456789012345678901230", "1234567890" * 4)
    }
    cases |= dict.fromkeys(["7.0", "1e40", "1" * 40 + ".5"])
    cases |= dict.fromkeys(["true", "null", "1.5", '{"id":"u1"}', '["u1"]'])
    assert_field_parses("id", cases)


def test_parses_only_top_level_fields_by_exact_name():
    reordered = (
        b'{"app":"chat","bytes":5,"antenna_id":"A","id":"u1","timestamp":1666519201}'
    )
    expected = {
        reordered: VALID_RECORD,
        payload_with_field("extra", '{"id":"other","bytes":[1]}'): VALID_RECORD,
        payload_with_field("log", f'"{"x" * 100_000}"'): VALID_RECORD,
        b'{"ID":"u1","device":{"id":"u1"},"bytes":5}': NULL_RECORD._replace(bytes=5),
    }
    assert parse_payloads(expected) == expected


def test_payload_other_than_single_json_object_parses_to_nulls():
    valid = payload(VALID_RECORD)
    invalid = [
        None,
        b"",
        b" ",
        b"text",
        b"5",
        b"null",
        valid[:-1],
        valid[:-9],
        b"[" + valid + b"]",
    ]
    invalid += [
        valid + b"junk",
        valid + valid,
        valid + b"," + valid,
        valid.replace(b"chat", b"ch\xffat"),
    ]
    invalid += [
        valid + b',"end of payload"] junk',
        valid + f',"{md5(valid).hexdigest()}"]'.encode(),
    ]
    assert parse_payloads(invalid) == dict.fromkeys(invalid, NULL_RECORD)


def test_fast_path_matches_json_parser_on_fuzzed_payloads():
    rng, fuzzed = Random(0), set()
    for _ in range(3000):
        value = bytearray(
            rng.choice([payload(VALID_RECORD), payload_with_field("bytes", "-120")])
        )
        index = rng.randrange(len(value))
        value[index : index + rng.randrange(2)] = rng.sample(b'"\\,:{}0-9Z .\n\xc3x', 1)
        fuzzed.add(bytes(value))
    # Leading whitespace is insignificant in JSON but bypasses the fast path.
    results = parse_payloads([*fuzzed, *(b" " + value for value in fuzzed)])
    assert [value for value in fuzzed if results[value] != results[b" " + value]] == []


def test_validation_reports_first_matching_rejection_reason():
    expected = {
        None: "no_payload",
        b"": "no_payload",
        b"[]": "not_an_object",
        b"{}": "bad_timestamp",
        payload(VALID_RECORD._replace(id=None, app=None)): "bad_id",
        payload_with_field("antenna_id", "false"): "bad_antenna_id",
        payload_with_field("bytes", '"5"'): "bad_bytes",
        payload_with_field("app", "null"): "bad_app",
        payload(VALID_RECORD._replace(id="", bytes=-1)): None,
    }
    assert (
        dict(
            collect_tuples(
                validate_messages(make_messages_df(expected)), "value", "reason"
            )
        )
        == expected
    )


def test_topic_options_disable_fail_on_data_loss():
    assert Topic(
        "broker:9092", "usage", {"startingOffsets": "earliest"}
    ).source_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "usage",
        "failOnDataLoss": "false",
        "startingOffsets": "earliest",
    }


def test_kafka_rows_are_converted_to_message_schema():
    kafka_schema = (
        "value binary, topic string, partition int, offset long, timestamp timestamp"
    )
    messages_df = as_messages(
        make_df(kafka_schema, [(b"{}", "usage", 3, 17, at("10:00"))])
    )
    assert messages_df.schema == schemas.MESSAGE_SCHEMA
    assert collect_tuples(messages_df) == [(3, 17, at("10:00"), b"{}")]

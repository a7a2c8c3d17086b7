"""Test decoding of feed lines, topic messages and cell documents. All corrupt input is synthetic."""

import json

from changestream import schemas
from changestream.operators import cells, feed, messages, records, topic_audit
from changestream.operators.records import RECORD_COLUMNS
from tests.builders import (
    T0_MILLIS,
    assert_rows,
    b64,
    make_feed_lines,
    change,
    make_event_df,
    make_df,
    millis,
    make_messages,
    collect_rows,
    make_scan_body,
)

EDGE_CASE_TITLE = ' Zürich "Nord" \\ \n\U0001f642' + "x" * 100


def make_message_df(spark, *values):
    return make_df(spark, schemas.MESSAGE, make_messages(values))


def make_scan_df(spark, *bodies):
    return make_df(spark, schemas.SCAN_REPLY, enumerate(bodies))


def test_extracts_payloads_only_from_lines_with_data_prefix(spark):
    lines = [
        ":ok",
        "",
        "event: message",
        " data: {}",
        "DATA: {}",
        "data:{}",
        'data:\t {"a": 1} \r',
    ]
    validated_df = feed.validate_payloads(
        make_df(spark, schemas.FEED_LINE, make_feed_lines(lines))
    )
    assert collect_rows(validated_df, "payload", "reason") == [
        ("{}", None),
        ('{"a": 1}', None),
    ]


def test_rejected_payloads_include_rejection_reason(spark):
    non_objects = ["42", "null", "true", '"text"', "[]", "[{}]"]
    with_trailing_data = ["{} x", "{}{}", "{},{}", "{}]}", "1,2"]
    malformed = [
        "",
        '{"id":4,',
        "{'id':7}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        *with_trailing_data,
    ]
    lines = make_feed_lines(
        f"data: {payload}" for payload in [*non_objects, *malformed, '{"a":1,"a":2}']
    )
    rejected_df = feed.rejected_payloads(
        feed.validate_payloads(make_df(spark, schemas.FEED_LINE, lines))
    )
    expected = dict.fromkeys(non_objects, "not_object") | dict.fromkeys(
        malformed, "malformed"
    )
    assert dict(collect_rows(rejected_df, "payload", "reason")) == expected


def test_invalid_integer_does_not_affect_other_fields(spark):
    messages_df = make_message_df(
        spark,
        *(
            {"id": value, "namespace": 3}
            for value in ("5", 5.0, 2**63, True, [5], -(2**63))
        ),
    )
    assert collect_rows(messages.parse_events(messages_df), "id", "namespace") == [
        (None, 3)
    ] * 5 + [(-(2**63), 3)]


def test_string_fields_coerce_other_types_to_json_text(spark):
    messages_df = make_message_df(
        spark, b'{"bot":true,"title":12,"user":["a"],"type":null}'
    )
    assert collect_rows(
        messages.parse_events(messages_df), "bot", "title", "user", "type"
    ) == [("true", "12", '["a"]', None)]


def test_numeric_literals_are_preserved_verbatim(spark):
    numbers = [
        "1.10",
        "1e3",
        "1E+999",
        "-0",
        "0.1234567890123456789012",
        "9" * 2_000,
        '[1.50,{"2":"3.0\\\\"}]',
    ]
    messages_df = make_message_df(
        spark,
        *(
            f'{{"title": {number},"timestamp":1741046400000.0}}'.encode()
            for number in numbers
        ),
    )
    assert collect_rows(messages.parse_events(messages_df), "title", "timestamp") == [
        (number, None) for number in numbers
    ]
    records_df = records.get_valid_records(records.validate_messages(messages_df))
    assert collect_rows(records_df, "title", "row_key") == [
        (number, "NS0_1741046400000.0_") for number in numbers
    ]


def test_parser_and_archiver_agree_on_message_validity(spark):
    many_escapes = json.dumps('"1\\' * 50_000)
    valid = [
        '{"a":1,"a":2}',
        "1e999",
        many_escapes,
        json.dumps(["a"] * 50_000),
        "[" * 900 + "]" * 900,
    ]
    malformed = ["01", "1.", "1.5.5", "-", "+1", "1 2", "{1:2}", "1e", '"open', "0x1"]
    messages_df = make_message_df(
        spark,
        *(f'{{"id":{value},"namespace":3}}'.encode() for value in valid + malformed),
    )
    expected = [(True, None, 3)] * len(valid) + [(False, None, None)] * len(malformed)
    assert (
        collect_rows(messages.parse_events(messages_df), "parsed", "id", "namespace")
        == expected
    )
    assert [
        reason is None
        for (reason,) in collect_rows(records.validate_messages(messages_df), "reason")
    ] == [parsed for parsed, *_ in expected]


def test_parser_uses_last_case_sensitive_top_level_match(spark):
    messages_df = make_message_df(
        spark, b'{"id":1,"ID":2,"id":3,"meta":{"id":4},"User":"ann"}'
    )
    assert collect_rows(messages.parse_events(messages_df), "parsed", "id", "user") == [
        (True, 3, None)
    ]


def test_unparseable_messages_are_retained_and_classified(spark):
    messages_df = make_message_df(
        spark, None, b'{"id":1,"title":"\xff"}', b'{"id":1,', b'[{"id":1}]'
    )
    assert (
        collect_rows(messages.parse_events(messages_df), "parsed", "id")
        == [(False, None)] * 4
    )
    rejected_df = records.get_rejected_messages(records.validate_messages(messages_df))
    assert collect_rows(rejected_df, "reason") == [
        ("no_value",),
        ("not_utf8",),
        ("malformed",),
        ("not_object",),
    ]


def test_parses_timestamps_in_epoch_seconds(spark):
    messages_df = make_message_df(
        spark, {"timestamp": T0_MILLIS // 1000 + 5}, {"timestamp": 2**62}
    )
    parsed_df = messages.parse_events(messages_df, epoch_unit="s")
    assert collect_rows(parsed_df, "timestamp", "event_time") == [
        (millis(5), 5),
        (None, None),
    ]


def test_events_round_trip_through_topic_messages(spark):
    changes = [
        change(title=EDGE_CASE_TITLE, user=""),
        dict.fromkeys(schemas.EVENT_FIELDS),
    ]
    parsed_df = messages.parse_events(
        messages.encode_events(make_event_df(spark, changes))
    )
    assert collect_rows(parsed_df, *schemas.EVENT_FIELDS) == [
        tuple(fields.values()) for fields in changes
    ]


def test_schema_drift_infers_json_types_regardless_of_string_content(spark):
    payload = {
        "n": 5,
        "quoted": "5",
        "brace": "{",
        "empty": "",
        'say "hi"': None,
        " a\\": [],
        "o": {"n": "x"},
        "b": False,
    }
    messages_df = make_message_df(spark, payload, b'{"twice":1,"twice":"one"}')
    assert dict(
        collect_rows(
            topic_audit.compute_schema_drift(messages_df), "field", "json_type"
        )
    ) == {
        "n": "number",
        "quoted": "string",
        "brace": "string",
        "empty": "string",
        'say "hi"': "null",
        " a\\": "array",
        "o": "object",
        "b": "boolean",
        "twice": "string",
    }


def test_defaults_fill_only_missing_fields(spark):
    messages_df = make_message_df(
        spark, {}, {"id": 0, "bot": "", "namespace": "4", "timestamp": 7, "user": None}
    )
    assert collect_rows(
        records.get_valid_records(records.validate_messages(messages_df)),
        *RECORD_COLUMNS,
    ) == [
        (f"NS0_{T0_MILLIS}_", "", "", "", "", "false", "0", str(T0_MILLIS)),
        ("NS4_7_0", "0", "", "", "", "", "4", "7"),
    ]


def test_long_cells_are_encoded_without_line_breaks(spark):
    cell_rows = collect_rows(
        cells.to_cells(
            records.to_event_records(
                make_event_df(spark, [change(title=EDGE_CASE_TITLE)])
            )
        )
    )
    assert [row[0] for row in cell_rows] == list(schemas.EVENT_FIELDS)
    assert cell_rows[2] == (
        "title",
        b64(f"NS0_{T0_MILLIS}_1"),
        b64("event:title"),
        b64(EDGE_CASE_TITLE),
    )


def test_records_round_trip_through_row_documents(spark):
    records_df = records.to_event_records(
        make_event_df(
            spark, [change(title=EDGE_CASE_TITLE), change(1, id=None, user=None)]
        )
    )
    replies_df = records_df.select("arrival_id", cells.build_row_document()).toDF(
        "reply_id", "body"
    )
    assert_rows(
        cells.decode_scan_rows(replies_df), collect_rows(records_df, *RECORD_COLUMNS)
    )
    assert all(
        body == json.dumps(json.loads(body), separators=(",", ":"))
        for _, body in collect_rows(replies_df)
    )


def test_duplicate_column_qualifiers_keep_last_cell(spark):
    row = (
        "k",
        [
            ("event:title", "first"),
            ("event:title:old", "last"),
            ("title", "nameless"),
            ("x:user", ""),
        ],
    )
    assert collect_rows(
        cells.decode_scan_rows(
            make_scan_df(spark, make_scan_body(row)), ["title", "user", "id"]
        )
    ) == [("k", "last", "", None)]


def test_duplicate_row_keys_keep_last_row_without_merging(spark):
    title_row = ("k", [("event:title", "early")])
    user_row = ("k", [("event:user", "ann")])
    replies_df = make_scan_df(
        spark,
        make_scan_body(title_row, ("bare", title_row[1])),
        make_scan_body(title_row, user_row, ("bare", None)),
    )
    assert_rows(
        cells.decode_scan_rows(replies_df, ["title", "user"]),
        [("k", None, "ann"), ("bare", None, None)],
    )


def test_malformed_scan_replies_produce_no_rows(spark):
    valid_body = make_scan_body(("k", None))
    assert cells.decode_scan_rows(
        make_scan_df(
            spark,
            None,
            "Not found",
            "{}",
            '{"Row":1}',
            valid_body[:-1],
            f"[{valid_body}]",
        )
    ).isEmpty()

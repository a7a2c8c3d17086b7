"""Generate a small dataset of edge cases: nulls, duplicates, ties, lookalike values and window boundaries.

All names and corrupted payloads are synthetic.
"""

import json
import random
import unicodedata
from pathlib import Path

from changestream import schemas
from tests.builders import (
    DAY,
    HOUR,
    T0_MILLIS,
    add_file,
    at,
    make_flag,
    millis,
    make_scan_body,
)

LOOKALIKE_USERS = [
    "ann",
    "Ann",
    " ann",
    *(unicodedata.normalize(form, "zoë") for form in ("NFC", "NFD")),
]
USERS = [
    *LOOKALIKE_USERS,
    "\N{FULLWIDTH DIGIT ONE}",
    "\N{SLIGHTLY SMILING FACE}",
    "",
    None,
    *["TidyBot"] * 5,
]
TITLES = [
    "Alpha",
    "Alpha",
    "alpha",
    'Say "hi" \\ bye',
    "x" * 200,
    "Жук",
    "0:Alpha",
    "",
    None,
]
NAMESPACES = [0, 0, 0, 1, 10, -1, None]
LABELS = [
    (0, "Main", ' a, "b" \\ ', "content"),
    (1, "Talk", "", None),
    (7, "Unused", None, "content"),
]
INVALID_PAYLOADS = [
    "",
    "42",
    "null",
    "[{}]",
    "plain text",
    '{"id": 4,',
    "{'id': 7}",
    '{"id": 8} trailing',
]

# Events cluster around these times: an hour boundary, two midnights and a quiet afternoon.
PEAK_TIMES = [-HOUR, 0, 15 * HOUR, DAY, DAY + 2 * HOUR]

# A burst in the last minute of 1969, and a change in 1906.
PRE_EPOCH_MILLIS = [*range(-60_000, 0, 9_999), -2_000_000_000_001]


def write_edge_case_tables(data_dir: Path) -> Path:
    rng = random.Random(7)
    changes = [_make_change(rng) for _ in range(1200)]
    changes += rng.choices(changes, k=60) + [changes[0]] * 40
    changes += [
        {**changes[1], "user": "ann", "timestamp": event_millis}
        for event_millis in PRE_EPOCH_MILLIS
    ]
    arrivals = [(_make_arrival_time(rng, fields), fields) for fields in changes]
    payloads = [
        (arrived_at, _make_payload(rng, fields)) for arrived_at, fields in arrivals
    ]
    counts = _counts(rng)
    tables = {
        "change_events": [
            {"arrival_id": n, "arrived_at": arrived_at, **fields}
            for n, (arrived_at, fields) in enumerate(arrivals)
        ],
        "topic_messages": _make_messages(rng, payloads),
        "feed_lines": _make_feed_lines(rng, payloads),
        "raw_store_scans": _make_scan_replies(
            rng, [_make_raw_row(fields) for fields in changes[::3]]
        ),
        "counts_store_scans": _make_scan_replies(
            rng, [_make_count_row(*row) for row in counts[::2] + _counts(rng)[:20]]
        ),
        "archived_counts": counts,
        "archived_anomalies": _make_flags(rng),
        "namespace_labels": list(LABELS),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in (rows[::2], rows[1::2]):
            add_file(data_dir / f"{name}.parquet", schemas.TABLES[name], part)
    return data_dir


def _make_change(rng: random.Random) -> dict:
    offset = rng.choice(
        [rng.randrange(-4, 5) * 30, rng.uniform(-100, 100), rng.uniform(-1200, 1200)]
    )
    event_millis = millis(rng.choice(PEAK_TIMES) + offset)
    return {
        "id": rng.choice([None, *range(20)]),
        "type": rng.choice(["edit"] * 8 + ["new", "log", "Edit", None]),
        "title": rng.choice(TITLES),
        "user": rng.choice(USERS),
        "bot": rng.choice(["false"] * 6 + ["true", "True", "1", None]),
        "namespace": rng.choice(NAMESPACES),
        "timestamp": rng.choice([event_millis] * 40 + [event_millis // 1000, None]),
    }


def _make_arrival_time(rng: random.Random, fields: dict):
    event_seconds = max(((fields["timestamp"] or 0) - T0_MILLIS) / 1000, -2 * HOUR)
    return at(int(event_seconds) + rng.choice([0, 1, 1, 1.0005, 2, -3, 70, 400, DAY]))


def _make_payload(rng: random.Random, fields: dict) -> str:
    if rng.random() < 0.05:
        return rng.choice(INVALID_PAYLOADS)
    overrides = rng.choice(
        [{}] * 8
        + [
            {"bot": True},
            {"id": "5"},
            {"title": 12},
            {"meta": {"id": 9}},
            {"meta": [1]},
        ]
    )
    payload = {
        name: value
        for name, value in {**fields, **overrides}.items()
        if rng.random() > 0.02
    }
    return json.dumps(payload, ensure_ascii=rng.random() < 0.5)


def _make_messages(rng: random.Random, payloads: list[tuple]) -> list[tuple]:
    values = [(arrived_at, text.encode()) for arrived_at, text in sorted(payloads)] + [
        (at(DAY), None),
        (at(DAY), b"\xff{}"),
    ]
    return [
        (rng.choice([0] * 8 + [1, 2]), 100 + offset, *value)
        for offset, value in enumerate(values)
    ]


def _make_feed_lines(rng: random.Random, payloads: list[tuple]) -> list[tuple]:
    templates = ["data: {}"] * 6 + ["data:{}", "data:\t{} \r", " data: {}", "DATA: {}"]
    lines = []
    for arrived_at, text in sorted(payloads):
        connection = rng.randrange(3)
        lines += [
            (connection, arrived_at, line)
            for line in ("event: message", rng.choice(templates).format(text), "")
        ]
    return [
        (line_number, *line)
        for line_number, line in enumerate([*lines, (9, at(0), ":ok")])
    ]


def _make_raw_row(fields: dict) -> tuple:
    cells = {
        name: "" if value is None else str(value) for name, value in fields.items()
    }
    return "NS{namespace}_{timestamp}_{id}".format(**cells), [
        (f"event:{name}", cell) for name, cell in cells.items()
    ]


def _make_count_row(namespace: int | None, window: dict, count: int) -> tuple:
    bounds = {
        f"window_{name}": f"{time:%Y-%m-%dT%H:%M:%SZ}" for name, time in window.items()
    }
    cells = {"namespace": namespace, "change_count": count, **bounds}
    key = f"{namespace}/{bounds['window_start']}"
    return key, [
        (f"stats:{name}", str(cell)) for name, cell in cells.items() if cell is not None
    ]


def _make_scan_replies(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    def maybe_corrupt(cells):
        column = rng.choice(cells)[0]
        return rng.choice(
            [cells] * 10
            + [
                None,
                cells[1:],
                [*cells, (f"{column}:old", "n/a")],
                [(column, ""), *cells],
            ]
        )

    scan_rows = [
        (key, maybe_corrupt(cells)) for key, cells in rows + rng.choices(rows, k=20)
    ]
    bodies = [
        make_scan_body(*scan_rows[start : start + 7])
        for start in range(0, len(scan_rows), 7)
    ]
    return list(
        enumerate([*bodies, None, "Not found", "{}", make_scan_body(), bodies[0][:-2]])
    )


def _counts(rng: random.Random) -> list[tuple]:
    starts = [
        rng.choice([-9 * DAY, -2 * DAY, 0]) + 30 * rng.randrange(-12, 12)
        for _ in range(150)
    ]
    rows = [
        (rng.choice(NAMESPACES), {"start": at(s), "end": at(s + 60)}, rng.randrange(5))
        for s in starts
    ]
    return rows + rows[:10]


def _make_flags(rng: random.Random) -> list[tuple]:
    starts = [
        rng.choice([-30 * DAY, 0, DAY]) + 60 * rng.randrange(-6, 6) for _ in range(200)
    ]
    flag_values = [True] * 8 + [False, None]
    rows = [
        make_flag(
            rng.choice([*USERS, "gone"]),
            start,
            rng.randrange(4, 12),
            rng.choice(flag_values),
        )
        for start in starts
    ]
    return rows + rows[:10]

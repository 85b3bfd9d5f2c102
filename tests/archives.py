"""Helpers for generating small test archives. All names, addresses and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import utc_time

_INT = pa.int32()
_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_PROVENANCE_FIELDS = {"batch_no": _INT, "source_file": _TEXT, "processing_time": _TIME}
_FEED_FIELDS = {
    "orders": {
        "order_id": _LONG,
        "order_timestamp": _TEXT,
        "customer_id": _LONG,
        "country_code": _TEXT,
        "amount": pa.float64(),
        "notifications": _TEXT,
    },
    "status": {"order_id": _LONG, "status": _TEXT, "status_timestamp": _TEXT},
    "customers_cdc": {
        "customer_id": _LONG,
        "name": _TEXT,
        "country": _TEXT,
        "email": _TEXT,
        "operation": _TEXT,
        "sequence": _LONG,
    },
}
_TABLE_COLUMNS = {
    **{
        f"raw_{feed}": fields | _PROVENANCE_FIELDS
        for feed, fields in _FEED_FIELDS.items()
    },
    "landed_lines": {
        "file_name": _TEXT,
        "line_no": _LONG,
        "feed": _TEXT,
        "batch_no": _INT,
        "line_text": _TEXT,
    },
    "ref_countries": {"country_code": _TEXT, "country_name": _TEXT, "capital": _TEXT},
    "country_updates": {
        "update_id": _LONG,
        "country_code": _TEXT,
        "capital": _TEXT,
        "batch_no": _INT,
    },
    "refresh_events": {
        "event_id": _LONG,
        "run_id": _LONG,
        "logged_at": _TIME,
        "severity": _TEXT,
        "event_type": _TEXT,
        "dataset": _TEXT,
        "message": _TEXT,
        "rows_written": _LONG,
        "expectations": pa.list_(
            pa.struct({"expectation": _TEXT, "passed": _LONG, "failed": _LONG})
        ),
    },
}

_BATCHES = (1, 2, 5, 6, 7, 9, 12)
_FIRST_ID = 5_000_000_000
_COUNTRY_CODES = ("XA", "XA", "XB", "XC", "xa", "XB ", "", "ZZ", None)
_INVALID_TIMESTAMPS = (
    None,
    "",
    "soon",
    "09/03/2025",
    "1741400000",
    "2025-02-30",
    "2025-03-09T25:00:00",
    "2025",
)
_INVALID_NUMBERS = ("n/a", "", "12,50", True, 3.0, "1e2", 2**70, "NaN", [1])
_MALFORMED_LINES = (
    *(
        "",
        " \t",
        "upload resumed",
        "504",
        '"ok"',
        "null",
        "[]",
        '[{"order_id":1}]',
        "{",
        '{"order_id":1,}',
    ),
    *(
        '{"order_id":1} and more',
        '{"order_id":1}{"order_id":2}',
        '{"order_id":1},{"order_id":2}',
        '{"order_id":1}]',
    ),
    *(
        "{'order_id':1}",
        '{"amount":NaN}',
        '{"order_id":01}',
        "{order_id:1}",
        '{"note":"\\q","order_id":1}',
    ),
)
_ADDED_FIELDS = {
    "channel": ("web", "", 7, None),
    "discount": (5, 0.25, "5", True),
    "gift": (True, False, "true", 1),
    "shipping": ({"speed": "slow", "boxes": 2}, {"speed": 3}, {}, "fast"),
    "tags": ([], ["a", None, [1]], "[1]", {"n": 1}),
    "Amount": (1.5,),
    "source_file": ("forged.json",),
    "odd.name": (1,),
    "never_set": (None,),
}


def write_archive(folder: Path, **tables: list[tuple]) -> str:
    """Write every archive table as Parquet. Tables that are not provided are written empty."""
    for name, columns in _TABLE_COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int, num_rows: int = 400) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with many nulls, ties, duplicates, conflicting records and boundary values.

    Each feed is skewed, with about a third of its rows on one hot key.
    """
    draw = random.Random(seed)
    generators = {
        "orders": _random_order,
        "status": _random_status,
        "customers_cdc": _random_change,
    }
    tables = {
        f"raw_{feed}": _simulate_deliveries(
            draw, [generate(draw) for _ in range(num_rows)]
        )
        for feed, generate in generators.items()
    }
    tables["landed_lines"] = [
        (
            f"{feed}.json",
            line_no,
            feed,
            draw.choice(_BATCHES),
            _random_json_line(draw, dict(zip(_FEED_FIELDS[feed], generate(draw)))),
        )
        for feed, generate in generators.items()
        for line_no in range(1, num_rows + 1)
    ]
    tables["ref_countries"] = [
        ("XA", "Aland", "Aville"),
        ("XB", "B'land", None),
        ("XC", "Çland", "Cville"),
    ]
    tables["country_updates"] = [
        (9, "XA", "Earlier", 2),
        (4, "XA", "Loser", 7),
        (5, "XA", "Winner", 7),
        (1, "XB", "Bville", 13),
        (2, "XC", None, 5),
        (3, "ZZ", "Nowhere", 1),
    ]
    tables["refresh_events"] = [
        _random_event(draw, event_id) for event_id in range(num_rows)
    ]
    return tables


def _random_key(draw: random.Random, num_keys: int) -> int | None:
    return draw.choices(
        [_FIRST_ID, None, 0, _FIRST_ID + draw.randrange(num_keys)], [33, 5, 2, 60]
    )[0]


def _random_timestamp_string(draw: random.Random) -> str | None:
    timestamp = utc_time(
        12 * draw.randrange(-2, 12), milliseconds=draw.choice([0, 0, 0, 1, -1, 1000])
    )
    naive_iso = timestamp.isoformat(
        timespec="milliseconds" if timestamp.microsecond else "seconds"
    )
    offset_iso = (
        timestamp.replace(tzinfo=UTC)
        .astimezone(timezone(timedelta(hours=5.5)))
        .isoformat()
    )
    valid_strings = [
        naive_iso,
        naive_iso,
        f" {naive_iso} ",
        naive_iso.replace("T", " "),
        f"{naive_iso}Z",
        offset_iso,
        naive_iso[:10],
    ]
    return draw.choice([*valid_strings, draw.choice(_INVALID_TIMESTAMPS)])


def _random_order(draw: random.Random) -> tuple:
    amount = draw.choice([None, 0.0, -5.0, 0.125, 10.0, 10.0, 19.99, 250.5, 1e9])
    notifications = draw.choice(["Y", "Y", "Y", "N", "N", "N", "y", "Y ", "", None])
    return (
        _random_key(draw, 90),
        _random_timestamp_string(draw),
        _random_key(draw, 50),
        draw.choice(_COUNTRY_CODES),
        amount,
        notifications,
    )


def _random_status(draw: random.Random) -> tuple:
    valid_status = draw.choice(["CREATED", "SHIPPED", "DELIVERED", "CANCELLED"])
    status = draw.choice(
        [
            valid_status,
            valid_status,
            valid_status,
            draw.choice([None, "", "delivered", "ON_HOLD", "配達", "😀", "ｚ"]),
        ]
    )
    return _random_key(draw, 100), status, _random_timestamp_string(draw)


def _random_change(draw: random.Random) -> tuple:
    customer_id = _random_key(draw, 45)
    sequence = (
        draw.randrange(80)
        if customer_id == _FIRST_ID
        else draw.choice([None, -(2**63), 1, 2, 3, 5, 2**63 - 1])
    )
    address = f"user{draw.randrange(250)}@mail.example"
    email = draw.choice(
        [
            None,
            None,
            "",
            " ",
            address,
            f" {address.upper()} ",
            draw.choice("éÉ") + address,
        ]
    )
    operation = draw.choice(
        ["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE", "delete", None]
    )
    name = draw.choice([None, "", "Zoë", 'Q "R"\\\n'])
    return (
        customer_id,
        name,
        draw.choice(["XA", "XA", "XA", "xa", None]),
        email,
        operation,
        sequence,
    )


def _simulate_deliveries(draw: random.Random, records: list[tuple]) -> list[tuple]:
    """Distribute records and some duplicates across source files.

    One file is redelivered twice: once with the same records, and once with an extra duplicate row.
    """
    rows = []
    for record in records + draw.sample(records, len(records) // 10):
        batch = draw.choice(_BATCHES)
        rows.append(
            (
                *record,
                batch,
                f"file-{batch}-{draw.randrange(2)}",
                utc_time(batch + draw.randrange(2)),
            )
        )
    redelivered = [row[:-3] for row in rows if row[-2] == rows[0][-2]]
    rows += [(*record, 12, "again", utc_time(99)) for record in reversed(redelivered)]
    return rows + [
        (*record, 12, "nearly-again", utc_time(99))
        for record in redelivered + redelivered[:1]
    ]


def _random_json_line(draw: random.Random, record: dict) -> str:
    if draw.random() < 0.15:
        return draw.choice(_MALFORMED_LINES)
    fields = {
        name: value
        for name, value in record.items()
        if value is not None or draw.random() < 0.5
    }
    for name, value in fields.items():
        if isinstance(value, int | float) and draw.random() < 0.2:
            fields[name] = draw.choice([str(value), str(value), *_INVALID_NUMBERS])
        elif isinstance(value, str) and draw.random() < 0.03:
            fields[name] = draw.choice([17, 1.5, False, {"b": 1, "a": [2]}])
    fields |= {
        name: draw.choice(values)
        for name, values in _ADDED_FIELDS.items()
        if draw.random() < 0.1
    }
    shuffled = dict(draw.sample(list(fields.items()), len(fields)))
    separators = draw.choice([(",", ":"), (" ,\r ", " : ")])
    return json.dumps(shuffled, ensure_ascii=draw.random() < 0.5, separators=separators)


def _random_event(draw: random.Random, event_id: int) -> tuple:
    event_type = draw.choice(["run", "flow", "flow", "flow"]) + draw.choice(
        ["_started", "_completed", "_failed"]
    )
    metrics = {
        "expectation": draw.choice(["a", "A", None]),
        "passed": draw.choice([None, 0, 7]),
        "failed": draw.choice([None, 0, 2]),
    }
    expectations = draw.choice([None, [], [metrics], [metrics, None, metrics]])
    dataset = draw.choice(["orders", "status", None])
    rows_written = draw.choice([None, 0, 12])
    return (
        event_id,
        draw.randrange(60),
        utc_time(20 * draw.randrange(9)),
        "INFO",
        event_type,
        dataset,
        None,
        rows_written,
        expectations,
    )

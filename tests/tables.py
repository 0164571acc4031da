"""Small input tables for tests. All values are synthetic, and many are deliberate edge cases."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TYPES = {"id": pa.int64(), "at": pa.timestamp("us"), "text": pa.string()}

_COLUMNS = {
    "order_feed": "file_id:id line_no:id landed_at:at order_id customer_id product_id order_date",
    "return_feed": "file_id:id line_no:id landed_at:at order_id return_reason return_date",
    "feed_files": "file_id:id batch_id:id feed bucket_name object_key modified_at:at size_bytes:id",
    "csv_uploads": "upload_id:id uploaded_at:at orders_csv returns_csv",
    "arrival_notices": "notice_id:id bucket_name object_key event_at:at received_at:at",
    "run_requests": "request_id:id requested_at:at bucket_orders bucket_returns key_orders "
    "key_returns output_database output_table",
    "run_polls": "poll_id:id request_id:id job_name run_id alt_run_id run_state observed_at:at "
    "error_text",
    "workflow_steps": "request_id:id step_no:id step_name entered_at:at error_text",
}

TABLES = tuple(_COLUMNS)


def to_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build the named input table as an Arrow table from tuples in column order."""
    columns = [column.partition(":") for column in _COLUMNS[name].split()]
    schema = pa.schema(
        [(column, _TYPES[type_key or "text"]) for column, _, type_key in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_input_tables(
    data_dir: Path, tables: Mapping[str, Iterable[Sequence]]
) -> str:
    """Append one Parquet file to each given table and create any other missing tables as empty."""
    for name in TABLES:
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(to_arrow_table(name, tables.get(name, [])), part_file)
    return str(data_dir)


def split_at_random(
    tables: Mapping[str, list], parts: int, seed: int = 0
) -> list[dict[str, list]]:
    """Randomly split each table's rows into `parts` batches, ignoring timestamp order."""
    shuffled = {
        name: random.Random(seed).sample(rows, len(rows))
        for name, rows in tables.items()
    }
    return [
        {name: rows[part::parts] for name, rows in shuffled.items()}
        for part in range(parts)
    ]


EDGE_CASE_TEXTS = [
    " ",
    "  padded  ",
    "NULL",
    "null",
    "\\N",
    "a,b",
    'say "hi"',
    '"',
    '""',
    'back\\slash\\"',
    "#hash",
    "tab\t",
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f4e6 box",
    "\uff5e box",
    "no\u00a0break",
    "line\u2028separator",
]

BAD_DATES = [
    None,
    "",
    " ",
    "2024-02-30",
    "2023-02-29",
    "2024-3-4",
    " 2024-03-04",
    "2024-03-04 ",
    "04/03/2024",
    "20240304",
    "2024-03-04 00:00:00",
    "0000-01-01",
    "+024-03-04",
    "\u0662\u0660\u0662\u0664-03-04",
]

_EXTRA_VALUES = {
    "Quantity": ["1", "-7", "+007", "2147483647"],
    "Parcel No": ["5", "2147483648", "-9223372036854775808"],
    "Serial": ["9223372036854775808", "9" * 38, "3"],
    "Unit Price": ["1.5", "2", ".5", "5.", "1e5", "9" * 39],
    "Gift Wrap": ["true", "FALSE", "True"],
    "Due": ["2024-02-29", "2025-01-01"],
    "Checked On": ["2024-02-29", "2024-03-10 02:30:00"],
    "Mixed": ["1", "true", " 2", "NaN", "1d", "2024-02-30", "2024-01-01 24:00:00"],
    "a.b, `c`": ["x", 'y "z"'],
    "quantity": ["many"],
    "order_id": ["1"],
    "": ["unnamed"],
}


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all eight tables with low cardinality to produce ties, duplicates and boundary cases."""
    rng = random.Random(seed)
    files = _files(rng)
    return {
        "feed_files": files,
        **_random_feed_lines(rng, files),
        "csv_uploads": [
            (n, _random_timestamp(rng), _csv(rng, True), _csv(rng, False))
            for n in range(70)
        ],
        "arrival_notices": _random_notices(rng, files),
        "run_requests": [
            _random_request(rng, request_id, files) for request_id in range(50)
        ],
        "run_polls": _with_duplicates(
            rng, [_random_poll(rng, poll_id) for poll_id in range(160)]
        ),
        "workflow_steps": _with_duplicates(rng, _random_steps(rng)),
    }


def _random_timestamp(
    rng: random.Random, base_time: datetime | None = None
) -> datetime:
    month_day_hours = [
        (3, 10, 2),
        (7, 1, 0),
        (10, 1, 0),
        (10, 2, 0),
        (11, 3, 1),
        (12, 1, 0),
    ]
    seconds = rng.choice(
        [-1e-6, 0, 0, 0.5, 29, 150, 150, 150.000001, 151, 300, 1800, 1801]
    )
    return (base_time or datetime(2024, *rng.choice(month_day_hours))) + timedelta(
        seconds=seconds
    )


def _random_date_string(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice([*BAD_DATES, "0001-01-01", "9999-12-31", "2024-02-29"])
    start = rng.choice([datetime(2024, 8, 1), datetime(2024, 11, 4)])
    return f"{start + timedelta(days=rng.choice([0, 1, 6, 7, 8, 14, 30, 31, 56, 57])):%Y-%m-%d}"


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _files(rng: random.Random) -> list[tuple]:
    batch_times = {batch_id: _random_timestamp(rng) for batch_id in range(14)}
    files = []
    for file_id in rng.sample(range(-5, 200), 110):
        feed = rng.choice(["orders", "returns"] * 8 + ["Orders", "other"])
        prefix = rng.choice(
            [feed] * 12 + ["tmp/" + feed, feed.upper(), "orders", "returns"]
        )
        key = (
            f"{prefix}_{rng.choice([*range(60), '\u00e9', '\U0001f4e6', '\uff5e'])}.csv"
        )
        batch_id = rng.choice([*batch_times, None])
        modified_at = _random_timestamp(
            rng, batch_times.get(batch_id) if rng.random() < 0.8 else None
        )
        size = rng.choice([0, *[rng.randint(1, 900)] * 9])
        files.append((file_id, batch_id, feed, f"in-{feed}", key, modified_at, size))
    return files


def _random_feed_lines(
    rng: random.Random, files: list[tuple]
) -> dict[str, list[tuple]]:
    order_ids = [f"A{n}" for n in range(90)]
    order_ids += [None, "", " ", "PENDING", "PENDING", "a1", "A2 ", "007", "7", "000"]
    order_ids += ["\u00e91", "\u00c91"]
    texts = [None, "", "two\nlines", "three\r\nlines\r", *EDGE_CASE_TEXTS]
    reasons = [
        "Too small",
        "too  small ",
        "To small",
        "Too smal",
        "oo smal",
        "a",
        "b",
        "ab",
    ]

    def make_order() -> tuple:
        customer_id = rng.choice(
            ["GUEST", "C1", "C2", f"C{rng.randrange(200)}", rng.choice(texts)]
        )
        product_id = rng.choice(
            ["P1", "P1", f"P{rng.randrange(25)}", rng.choice(texts)]
        )
        return rng.choice(order_ids), customer_id, product_id, _random_date_string(rng)

    def make_return() -> tuple:
        order_id = rng.choice([*order_ids[40:], "no receipt", "a3", " 0A4", "07"])
        return order_id, rng.choice(reasons * 3 + texts), _random_date_string(rng)

    tables = {}
    factories = {
        "order_feed": ("orders", make_order),
        "return_feed": ("returns", make_return),
    }
    for table, (feed, make_record) in factories.items():
        listed_files = [
            (file[0], file[5])
            for file in files
            if file[2] == feed or rng.random() < 0.05
        ]
        rows, records = [], []
        for file_id, landed_at in [*listed_files, (999, _random_timestamp(rng))]:
            n_reused = rng.choice([0, 0, len(records), max(len(records) - 1, 0)])
            n_new = rng.choice([0, 0, 1] if n_reused else [0, 1, 3, 9, 20])
            records = rng.sample(records, n_reused) + [
                make_record() for _ in range(n_new)
            ]
            for line_no, values in zip(rng.sample(range(1, 99), len(records)), records):
                rows.append(
                    (
                        file_id,
                        line_no,
                        rng.choice([landed_at] * 20 + [_random_timestamp(rng)]),
                        *values,
                    )
                )
        tables[table] = rows
    return tables


def _csv(rng: random.Random, is_orders: bool) -> str:
    dates = ["2024-05-01"] * 9 + [text or "" for text in BAD_DATES]
    values = {"Order ID": ["A1", "A2", "a1", "007", "7", ""]}
    if is_orders == (rng.random() < 0.95):
        values |= {
            "Customer ID": EDGE_CASE_TEXTS,
            "Product ID": ["P1", ""],
            "Order Date": dates,
        }
    else:
        values |= {
            "Return Reason": [*EDGE_CASE_TEXTS, "lone\rreturn"],
            "Return Date": dates,
        }
    values |= dict(rng.sample(list(_EXTRA_VALUES.items()), rng.choice([0, 1, 3])))
    header = [name for name in values if rng.random() < 0.95] or ["Order ID"]
    header = rng.sample(header, len(header)) + rng.choice([[], [], header[:1]])
    quote_all = rng.random() < 0.2

    def format_record(fields: list[str]) -> str:
        return ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if quote_all or set(field) & set('",')
                else field
            )
            for field in fields
        )

    lines = [""] * rng.choice([0, 0, 2]) + [format_record(header)]
    for _ in range(rng.choice([0, 1, 2, 8])):
        fields = [rng.choice(values[name]) for name in header]
        lines.append(
            format_record(
                rng.choice([fields] * 6 + [fields[:-1], [*fields, "x"], [], [" "]])
            )
        )
    line_end = rng.choice(["\n", "\r\n"])
    text = (
        rng.choice(["", "\ufeff"]) + line_end.join(lines) + rng.choice(["", line_end])
    )
    semicolon_delimited = text.replace('"', "").replace(",", ";")
    return rng.choice(
        [text] * 20 + ["", "\ufeff", "\n", text.lower(), semicolon_delimited]
    )


def _random_notices(rng: random.Random, files: list[tuple]) -> list[tuple]:
    objects = [file[3:5] for file in files] + [("in-orders", "unlisted")]
    events = [
        (rng.randrange(40), *rng.choice(objects), _random_timestamp(rng))
        for _ in range(70)
    ]
    return _with_duplicates(
        rng, [(*event, _random_timestamp(rng)) for event in rng.choices(events, k=100)]
    )


def _random_request(rng: random.Random, request_id: int, files: list[tuple]) -> tuple:
    orders_file, returns_file = (
        rng.choice([file for file in files if file[2] == feed or rng.random() < 0.05])
        for feed in ("orders", "returns")
    )
    fields = (
        orders_file[3],
        returns_file[3],
        orders_file[4],
        returns_file[4],
        "shop",
        "joined",
    )
    return (
        request_id,
        _random_timestamp(rng),
        *[rng.choice([field] * 30 + [None, "", " "]) for field in fields],
    )


def _random_poll(rng: random.Random, poll_id: int) -> tuple:
    states = ["SUCCEEDED", "FAILED", "STOPPED"] * 2 + [
        "RUNNING",
        "TIMEOUT",
        "succeeded",
        None,
    ]
    run_ids = [
        rng.choice([None, "", *[f"run %s {rng.randrange(60)}"] * 4]) for _ in range(2)
    ]
    request_id = rng.choice([None, *range(55)])
    job_name = rng.choice(["join", "join", "100% 'other'"])
    return (
        poll_id,
        request_id,
        job_name,
        *run_ids,
        rng.choice(states),
        _random_timestamp(rng),
        None,
    )


def _random_steps(rng: random.Random) -> list[tuple]:
    step_names = [
        "start",
        "poll",
        "(none)",
        "notify_success",
        "notify_failure",
        "NOTIFY_FAILURE",
    ]
    errors = [None, None, None, "", 'broke:\n"badly"']
    return [
        (
            request_id,
            step_no,
            rng.choice(step_names),
            _random_timestamp(rng),
            rng.choice(errors),
        )
        for request_id in range(55)
        for step_no in rng.sample(range(1, 8), rng.randrange(7))
    ]

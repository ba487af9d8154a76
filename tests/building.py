"""Test data builders. All personal details, passwords and malformed payloads are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.schemas import DETAIL_COLUMNS, ENVELOPE_SCHEMA
from tillstream.sources import tables
from tillstream.sources.tables import InputTable

INPUT_TABLES = (
    tables.MESSAGES,
    tables.ARCHIVE_LINES,
    tables.DETAILS,
    tables.YEAR_UPDATES,
    tables.COUNTRY_UPDATES,
)
BASE_TIME = datetime(2026, 3, 8, 12, tzinfo=UTC)

MALFORMED_PAYLOADS = (
    None,
    b"",
    b" \t\r\n",
    b"{oops",
    b"ping",
    b"null",
    b"42",
    b"\x1f\x8b\xff\x00",
    b'[{"results":[{"user":{"username":"ann"}}]}]',
    b'{"nationality":"IE","results":[{"user":{"username":"ann"}}],"seed":"cut of',
    b'{"results":[{"user":{"username":"ann","dob":"x"}}],"nationality":"I\\qE"}',
)
PAYLOADS_WITHOUT_SALES = (
    b"{}",
    b'{"error":"till is busy"}',
    b'{"results":[],"nationality":"IE"}',
    b'{"results":null,"nationality":"IE"}',
    b'{"results":{"user":{"username":"ann","hat":1}},"nationality":"IE"}',
    b'{"Results":[{"user":{"username":"ann"}}],"Nationality":"IE"}',
)


def timestamp_at(seconds: float = 0, **delta_kwargs: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds, **delta_kwargs)


def payload(
    *users, nationality="IE", cards=("Credit",), product="HOM-1-", amount=10.0, **top
):
    """Build a message payload. Each user is either a dict of fields or a username."""
    items = [
        {"user": {"username": user} if isinstance(user, str) else user}
        for user in users
    ]
    detail = {"tran_card_type": cards, "product_id": product, "tran_amount": amount}
    return {"results": items, "nationality": nationality, "tran_detail": detail, **top}


def message(value, sent=BASE_TIME, partition=0, offset=None) -> dict:
    if isinstance(value, dict):
        value = json.dumps(value, ensure_ascii=False).encode()
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "sales",
        "msg_value": value,
        "msg_timestamp": sent,
        "timestamp_type": 0,
    }


def assign_offsets(messages, start_offset: int = 0) -> list[dict]:
    """Return the messages with missing offsets set to their index plus ``start_offset``."""
    return [
        {
            **msg,
            "msg_offset": offset if msg["msg_offset"] is None else msg["msg_offset"],
        }
        for offset, msg in enumerate(messages, start_offset)
    ]


def create_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def topic(spark: SparkSession, *messages: dict) -> DataFrame:
    return create_dataframe(spark, assign_offsets(messages), ENVELOPE_SCHEMA)


def append_parquet_file(data_dir, table: InputTable, rows: list[dict]) -> None:
    table_dir = Path(data_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_arriving"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), staging_path
    )
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(
    data_dir, rows_by_table: dict[InputTable, list[dict]], files: int = 1
) -> str:
    """Write all five input tables; any missing from ``rows_by_table`` are written empty."""
    for table in INPUT_TABLES:
        for file_index in range(files):
            append_parquet_file(
                data_dir, table, rows_by_table.get(table, [])[file_index::files]
            )
    return str(data_dir)


def remove_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    commit_logs = list(output_dir.rglob("commits"))
    assert commit_logs
    for commit_log in commit_logs:
        last_batch_id = max(
            int(path.name) for path in commit_log.iterdir() if path.name.isdigit()
        )
        (commit_log / str(last_batch_id)).unlink()
        (commit_log / f".{last_batch_id}.crc").unlink(missing_ok=True)


_ABSENT = object()
_NAMES = ["guest"] * 5 + [
    "ann",
    "Ann",
    "bo",
    "cy",
    "di",
    "￮",
    "\U0001f600",
    " ",
    "",
    None,
]
_EMAILS = ["g@x.test"] * 3 + [
    " G@X.test ",
    "É@x.test",
    "é@x.test",
    "\tb@x.test",
    " ",
    "",
    None,
]
_COUNTRIES = ["US"] * 4 + ["IE", "IE", "DE", "ie", "IE ", "", None]
_CARDS = ["Credit", "Credit ", "Debit", "07", " 2.5e1 ", "NaN", "1f", "", None]
_PRODUCTS = ["HOM-1-", "HOM-2-", "HOM-3-", "TOY-1-", "TOY-2-", "toy-1-", "7", "", None]
_AMOUNTS = [10.0, 10.0, 0.1, 0.2, 63.46, 0.0, -0.01, -7.5, 999999999.99, None]
_SECONDS = [
    0,
    -1,
    2**31 - 1,
    -(2**31),
    951782400,
    1267315200,
    1267401600,
    1704067199,
    1704067200,
]
_INVALID_NUMBERS = [2**31, 1704067200000, "1704067200", "", 1.5, [1], None, _ABSENT]
_DATES = [
    "2023-12-31 23:59:59",
    "2024-01-01 00:00:00",
    "2024-02-29 12:00:00",
    "2024-03-10 02:30:00",
    "2021-06-01 08:00:00",
    "1969-12-31 23:59:59",
    "2023-02-29 12:00:00",
    "2024-01-01 24:00:00",
    "2024-1-1 0:0:0",
    "2024-01-01T00:00:00",
    "2024-01-01 00:00:00\n",
    "0000-00-00 00:00:00",
    "",
    None,
]

# Time gaps at, just below and just above the thresholds used by the jobs.
_GAP_SECONDS = [
    0,
    0,
    0,
    1,
    4.999999,
    5,
    5.000001,
    10,
    30,
    60,
    60.000001,
    1799,
    1800,
    1800.000001,
]


def _drop_absent_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not _ABSENT}


def _make_edge_case_payload(pick) -> dict:
    def make_user() -> dict:
        address = {
            "city": pick(["Cork", "Cork", None]),
            "zip": pick([1, 1, 1, "K1A 0B1", _ABSENT]),
        }
        user_index = pick(range(12))
        contacts = {
            "email": f"{user_index // 2}@x",
            "cell": f"+{(user_index + 1) // 2}",
        }
        linked_user = {"username": f"u{user_index}", **contacts}
        pool_user = {
            "username": pick(_NAMES),
            "email": pick(_EMAILS),
            "cell": pick(["n/a", None]),
        }
        fields = {
            **pick([linked_user, pool_user, pool_user, pool_user]),
            "name": pick(
                [{"first": "a\nb", "last": "c"}, {"first": "d"}, "no object", _ABSENT]
            ),
            "location": pick([_drop_absent_fields(address)] * 5 + ["1 Main St", None]),
            "registered": pick(_SECONDS * 3 + _INVALID_NUMBERS),
            "dob": pick(_SECONDS + _INVALID_NUMBERS),
            "password": "not-a-real-password",
            "PPS": pick(["P1", _ABSENT]),
            "pps": pick(["unknown name", _ABSENT, _ABSENT]),
        }
        return _drop_absent_fields(fields)

    items = [
        pick([{"user": make_user()}] * 12 + [None, {"user": None}, {}])
        for _ in range(6)
    ]
    detail = {
        "tran_card_type": pick(
            [[pick(_CARDS), pick(_CARDS)]] * 6 + [[], "Credit", None]
        ),
        "product_id": pick([*_PRODUCTS, 723]),
        "tran_amount": pick([*_AMOUNTS, 8, 1.005, -2.675, "5.5", "NaN", _ABSENT]),
        "coupon": pick([None, _ABSENT, _ABSENT]),
    }
    fields = {
        "results": items[: pick([1, 1, 1, 2, 6])],
        "nationality": pick([*_COUNTRIES, 999]),
        "seed": pick(["s1", "s2", "é", None]),
        "version": pick(["1.4", "2.0", None]),
        "tran_detail": pick([_drop_absent_fields(detail)] * 9 + ["pending", _ABSENT]),
    }
    return _drop_absent_fields(fields)


def _make_edge_case_messages(pick) -> list[dict]:
    rows = []
    offsets = [5, 0, 2**40]
    current_time = timestamp_at(days=-5)
    values = [
        *MALFORMED_PAYLOADS,
        *PAYLOADS_WITHOUT_SALES,
        *(_make_edge_case_payload(pick) for _ in range(250)),
    ]
    for value in values + [pick(values) for _ in range(20)] + [values[-1]] * 20:
        current_time += timedelta(seconds=pick(_GAP_SECONDS * 3 + [86_400]))
        partition = pick([0, 0, 1, 2])
        offsets[partition] += pick([1] * 8 + [2, 50])
        event_time = current_time - timedelta(
            seconds=pick([0] * 12 + [5, 900, 2 * 86_400])
        )
        rows.append(message(value, event_time, partition, offsets[partition]))
    return rows


def _make_edge_case_detail(pick) -> dict:
    return {
        "user_id": pick(_NAMES),
        "first_name": pick(["ann", None]),
        "last_name": "lee",
        "gender": pick(["female", None]),
        "city": pick(["Cork", "Cork", None]),
        "state": pick(["Munster", "Munster", None]),
        "zip": pick([1, 1, None]),
        "email": pick([*_EMAILS, *(f"{i}@x" for i in range(3))]),
        "nationality": pick(_COUNTRIES),
        "tran_date": pick(_DATES),
        **_make_edge_case_enrichment(pick),
    }


def _make_edge_case_enrichment(pick) -> dict:
    return {
        "tran_card_type": pick(_CARDS),
        "product_id": pick([*_PRODUCTS, *(f"P{i}" for i in range(12))]),
        "tran_amount": pick(_AMOUNTS),
        "written_at": timestamp_at(days=-pick([10, 10, 10, 11, 30, 50])),
    }


def _make_edge_case_archive_lines(pick, details: list[dict]) -> list[dict]:
    def make_json_line(detail: dict) -> str:
        fields = {
            name: detail[name] for name in DETAIL_COLUMNS if detail[name] is not None
        }
        extras = {
            "registered": pick(_SECONDS * 3 + _INVALID_NUMBERS),
            "dob": pick(_SECONDS * 3 + _INVALID_NUMBERS),
            "password": "not-a-real-password",
            "PPS": pick(["P1", _ABSENT]),
            **pick(
                [{}] * 8 + [{"zip": "1"}, {"tran_amount": "4.5"}, {"loader": "manual"}]
            ),
        }
        return json.dumps(_drop_absent_fields({**fields, **extras}))

    texts = [
        make_json_line({**detail, **_make_edge_case_enrichment(pick)})
        for detail in details
    ]
    texts += [pick(texts) for _ in range(25)] + [
        "",
        " ",
        "{}",
        "[{}]",
        texts[0][:-9],
        "7",
    ]
    files = {f"raw-{i // 20}.json": texts[i : i + 20] for i in range(0, len(texts), 20)}
    files |= {
        "copy.json": texts[19::-1],
        "z.json": texts[:20],
        "twice.json": texts[:20] * 2,
    }
    lines = ((name, text) for name, content in files.items() for text in content)
    return [
        {"line_id": line_id, "file_name": name, "json_line": text}
        for line_id, (name, text) in enumerate(lines)
    ]


def _make_edge_case_update_log(
    rng: random.Random, key: str, count_col: str, key_values: list
) -> list[dict]:
    """Build an update log whose IDs, timestamps, runs and epochs imply conflicting orderings."""
    pick = rng.choice
    return [
        {
            "update_id": update_id,
            "written_at": timestamp_at(
                pick(_GAP_SECONDS), days=pick([0] * 9 + [1, 2, 9, 20, 21, -21_000]) / 2
            ),
            "run_id": pick([1, 1, 1, 2, 7, len(key_values)]),
            "epoch_id": pick([*range(12), 500]),
            key: pick(key_values),
            count_col: rng.randrange(1000),
        }
        for update_id in rng.sample(range(-50, 10_000), 700)
    ]


def make_edge_case_tables(seed: int = 1) -> dict[InputTable, list[dict]]:
    """Build all five tables, shuffled, with hot keys, ties, nulls, invalid and boundary values."""
    rng = random.Random(seed)
    pick = rng.choice
    sales = [_make_edge_case_detail(pick) for _ in range(260)]
    detail_rows = (
        sales[:220]
        + sales[:15]
        + [{**sale, **_make_edge_case_enrichment(pick)} for sale in sales[10:50]]
    )
    rows_by_table = {
        tables.MESSAGES: _make_edge_case_messages(pick),
        tables.ARCHIVE_LINES: _make_edge_case_archive_lines(
            pick, sales[30:] + sales[-5:]
        ),
        tables.DETAILS: detail_rows + [{"written_at": timestamp_at(days=-10)}] * 2,
        tables.YEAR_UPDATES: _make_edge_case_update_log(
            rng, "tran_year", "tran_year_count", [2024, -1, None]
        ),
        tables.COUNTRY_UPDATES: _make_edge_case_update_log(
            rng, "nationality", "tran_country_count", _COUNTRIES
        ),
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table

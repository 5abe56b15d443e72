"""Helpers for building test feeds. All rows added or corrupted here are synthetic test data."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.entities import ENTITIES

_TIME = pa.timestamp("us", "UTC")
_ENVELOPE = {
    "pk": "string",
    "raw_data": "string",
    "updated_at": _TIME,
    "_extracted_at": _TIME,
}
COLUMNS = {
    **{f"raw_{entity}": _ENVELOPE for entity in ENTITIES},
    "api_pages": {
        "page_id": "int64",
        "pull_id": "int64",
        "entity": "string",
        "run_date": "date32",
        "request_cursor": "string",
        "fetched_at": _TIME,
        "body": "string",
    },
    "extract_watermarks": {
        "entity_name": "string",
        "last_updated": _TIME,
        "updated_at": _TIME,
    },
    "payment_csv_lines": {
        "line_id": "int64",
        "file_name": "string",
        "line_no": "int32",
        "line_text": "string",
    },
    "franchise_feed": {"delivery_id": "int64", "entity": "string", **_ENVELOPE},
    "pages": {"page_id": "int64", "url": "string"},
}

EDGE_CASE_VALUES = (
    *(
        None,
        True,
        "true",
        "TRUE",
        "",
        " ",
        "\t",
        "n/a",
        "[x]",
        "{}",
        "Ünï😀",
        {"a": 1},
        [1],
    ),
    *(
        0,
        -1,
        "7",
        2**31 - 1,
        2**31,
        12.345,
        "-12.345",
        "9999999999.99",
        "1,250.00",
        " 5",
    ),
    *(
        "2024-02-30T00:00:00Z",
        "2024-03-10T02:30:00",
        "2024-02-29",
        "2019-01-01T00:00:00Z",
    ),
    *("2025-12-31T23:30:00-01:00", "2023-01-01T00:30:00.25+01:00"),
)
MALFORMED_PAYLOADS = (
    "",
    "null",
    "[]",
    '"text"',
    '{"id": "cut',
    '{"id": 1} junk',
    "{'id': 1}",
    "{}",
)
EDGE_CASE_URLS = (
    *(
        None,
        None,
        "",
        "shop.example",
        "shop.example?ref=a/b?c",
        "android-app://app.example/x?y",
    ),
    *("http://a.example:80/?href=1&ref=2", "https://a.example/p?utm_source=&ref=x#top"),
    "https://a.example/to/http://b.example/?utm_source=aref=butm_source=c",
)
EDGE_CASE_CSV_LINES = (
    *(
        "",
        " ",
        ",,,,,,",
        '"","","","","","",""',
        'a,b,c,1,,NULL,"open',
        "a,b,c,1,,x,y,z",
        "a,b",
    ),
    *(
        '007, b ,"c,d",12.345,2024-01-01T01:00:00+01:00,"say ""hi""",""""',
        "a,b,c,n/a,soon,x,y",
    ),
)


def at(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_raw_record(pk: str, extracted_at: str | datetime, **fields) -> dict:
    """Build a raw table row with `fields` in its JSON payload."""
    extracted_ts = at(extracted_at) if isinstance(extracted_at, str) else extracted_at
    updated_at = fields.get("updatedAt")
    return {
        "pk": pk,
        "raw_data": json.dumps({"id": pk, **fields}),
        "updated_at": datetime.fromisoformat(updated_at) if updated_at else None,
        "_extracted_at": extracted_ts,
    }


def make_api_page(
    page_id, entity, records, run="2025-12-08", pull=None, cursor=None, then=None
) -> dict:
    """Build a landed API response. `records` is a list of records or the raw response body."""
    body = {"data": records, "has_more": then is not None, "next_cursor": then}
    return {
        "page_id": page_id,
        "pull_id": page_id if pull is None else pull,
        "entity": entity,
        "run_date": date.fromisoformat(run),
        "request_cursor": cursor,
        "fetched_at": at(run),
        "body": json.dumps(body) if isinstance(records, list) else records,
    }


def read_table(folder: str | Path, name: str) -> list[dict]:
    return pq.read_table(
        Path(folder) / f"{name}.parquet", columns=list(COLUMNS[name])
    ).to_pylist()


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(COLUMNS[name].items())), path)


def write_feed(folder: Path, **tables: list[dict]) -> str:
    """Write a feed with the given rows to `folder`. All other tables are written empty."""
    for name in COLUMNS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_edge_case_feed(source_dir: Path, folder: Path) -> str:
    """Copy a feed, adding bad payloads, duplicates, hot keys and API, CSV and URL edge cases."""
    rng = random.Random(7)
    tables = {name: read_table(source_dir, name) for name in COLUMNS}
    for entity in ENTITIES:
        tables[f"raw_{entity}"] += _make_corrupted_rows(tables[f"raw_{entity}"], rng)
    for name, rows in _make_hot_key_rows(rng).items():
        tables[name] += rows
    tables["api_pages"] += _make_edge_case_pages()
    tables["pages"] += [
        {"page_id": -i, "url": url} for i, url in enumerate(EDGE_CASE_URLS, 1)
    ]
    tables["payment_csv_lines"] += [
        {
            "line_id": -i,
            "file_name": "odd.csv",
            "line_no": 2 + i // 3 * 2,
            "line_text": text,
        }
        for i, text in enumerate(EDGE_CASE_CSV_LINES, 1)
    ]
    return write_feed(folder, **tables)


def _make_corrupted_rows(rows: list[dict], rng: random.Random) -> list[dict]:
    corrupted = []
    for n, row in enumerate(rng.sample(rows, len(rows) // 4), 1):
        payload = json.loads(row["raw_data"])
        payload[rng.choice(list(payload))] = rng.choice(EDGE_CASE_VALUES)
        extracted_at = row["_extracted_at"] + timedelta(
            days=rng.choice([0, 400]), microseconds=n
        )
        corrupted.append(
            {**row, "raw_data": json.dumps(payload), "_extracted_at": extracted_at}
        )
    for n, text in enumerate(MALFORMED_PAYLOADS):
        corrupted.append(
            {**make_raw_record(f"BROKEN-{n}", "2024-06-01"), "raw_data": text}
        )
    return corrupted + corrupted[:5] + [rows[0]] * 40


def _make_hot_key_rows(rng: random.Random) -> dict[str, list[dict]]:
    """Build a frequently updated customer and product, with orders at their version boundaries."""
    days = [at("2023-01-01") + timedelta(days=7 * n) for n in range(150)]
    customers = []
    products = []
    orders = []
    items = []
    for n, day in enumerate(days):
        timestamps = {
            "updatedAt": day.isoformat(),
            "effectiveFrom": rng.choice(days).isoformat(),
        }
        arrival = day + timedelta(days=rng.choice([1, 1, 1, 30]), seconds=n)
        segment = rng.choice(["retail", "retail", "vip", None])
        customers.append(make_raw_record("HOT", arrival, segment=segment, **timestamps))
        prices = {
            "sellingPrice": rng.choice(["9.99", "9.99", "12", None]),
            "costPrice": "8",
        }
        products.append(
            make_raw_record("HOT", arrival, isDeleted=n > 140, **prices, **timestamps)
        )
        ordered_at = day + timedelta(
            microseconds=rng.choice([-1, 0]), days=rng.choice([0, 90, -90])
        )
        order = {
            "customerId": "HOT",
            "storeId": "STO-001",
            "orderedAt": ordered_at.isoformat(),
        }
        orders.append(make_raw_record(f"HOT-{n}", day, **order))
        for order_no in (n, 0):
            line = {
                "orderId": f"HOT-{order_no}",
                "productId": "HOT",
                "quantity": 6,
                "lineTotal": "60",
            }
            items.append(
                make_raw_record(f"HOT-{len(items)}", day, unitPrice="10", **line)
            )
    return {
        "raw_customers": customers,
        "raw_products": products,
        "raw_orders": orders,
        "raw_order_items": items,
    }


def _make_edge_case_pages() -> list[dict]:
    keyless_json = (
        '{"z": "é\\u001f\\"", "a": {"y": [1.50, 1e2, null], "x": true}, "id": ""}'
    )
    stale = {"id": "HOT", "segment": "online", "updatedAt": "2020-01-01T00:00:00Z"}
    newer = {"id": "HOT", "segment": "vip", "updatedAt": "2026-01-01T01:00:00+01:00"}
    return [
        make_api_page(
            9001,
            "stores",
            [1, '{"id": "text"}', None, [{"id": "nested"}], {"store": 42}, {}],
        ),
        make_api_page(9002, "stores", f'{{"data": [{keyless_json}, {keyless_json}]}}'),
        make_api_page(9003, "stores", '{"data": [{"id": "junk follows"}]} junk'),
        make_api_page(9004, "stores", '{"data": {"id": "no array"}}'),
        make_api_page(9005, "gift cards/", [newer, {"order": 1}]),
        make_api_page(9006, "", [{"id": "E1"}]),
        {
            **make_api_page(9007, "customers", [newer], run="2025-12-16"),
            "fetched_at": at("2020-01-01"),
        },
        make_api_page(9008, "customers", [newer, stale], run="2025-12-24"),
        make_api_page(
            9009,
            "orders",
            [{"order_id": {}, "id": "", "order": "O-9"}],
            pull=9009,
            then="b",
        ),
        make_api_page(9010, "orders", [], pull=9009, cursor="b", then="c"),
        make_api_page(9011, "orders", [], pull=9009, cursor="c", then="b"),
        make_api_page(9012, "employees", None, run="2025-12-24"),
    ]

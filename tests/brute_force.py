"""Pure Python reference implementations of the ingestion rules that SQL cannot express."""

import hashlib
import json
import re
from collections.abc import Iterator
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tillhouse.sources.entities import ENTITIES


class Number(str):
    """A JSON number stored as its original text."""


def parse(text: str | None):
    """Parse JSON, preserving the original text of numbers. Return None for invalid JSON."""
    try:
        return json.loads(
            text, parse_float=Number, parse_int=Number, parse_constant=int
        )
    except (TypeError, ValueError):
        return None


def canonical(value) -> str:
    if isinstance(value, dict):
        members = (
            f"{canonical(key)}: {canonical(value[key])}" for key in sorted(value)
        )
        return "{" + ", ".join(members) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(canonical, value)) + "]"
    return (
        str(value)
        if isinstance(value, Number)
        else json.dumps(value, ensure_ascii=False)
    )


def canonicalize_json(text: str) -> str:
    return canonical(parse(text))


def as_text(value) -> str | None:
    if isinstance(value, bool):
        return json.dumps(value)
    return str(value) if isinstance(value, str) else None


def as_time(value) -> datetime | None:
    if not re.fullmatch(
        r"[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-]\d\d:\d\d)", as_text(value) or ""
    ):
        return None
    try:
        return datetime.fromisoformat(value)
    except ValueError:
        return None


def as_money(value) -> Decimal | None:
    text = as_text(value)
    if not isinstance(parse(text), Number) or text != text.strip():
        return None
    if abs(Decimal(text)) >= Decimal("9999999999.995"):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def is_usable(page: dict) -> bool:
    body = parse(page["body"])
    return isinstance(body, dict) and isinstance(body.get("data"), list)


def records(pages: list[dict]) -> Iterator[dict]:
    """Yield the records from all valid pages in arrival order."""
    for page in sorted(
        filter(is_usable, pages), key=lambda p: (p["run_date"], p["page_id"])
    ):
        key_field = (
            ENTITIES[page["entity"]].key_field if page["entity"] in ENTITIES else "id"
        )
        key_fields = (key_field, "id", key_field.removesuffix("_id"))
        for record_no, record in enumerate(parse(page["body"])["data"], 1):
            if isinstance(record, dict):
                key = next(
                    filter(None, (as_text(record.get(name)) for name in key_fields)),
                    None,
                )
                raw_data = canonical(record)
                yield {
                    **page,
                    "record_no": record_no,
                    "source_key": key,
                    "pk": key or hashlib.sha256(raw_data.encode()).hexdigest(),
                    "raw_data": raw_data,
                    "updated_at": as_time(record.get("updatedAt")),
                }


def expected_lake_records(pages: list[dict]) -> dict[tuple[str, str], dict]:
    """Return the expected lake contents: the last record to arrive per known entity and key."""
    return {
        (r["entity"], r["pk"]): r for r in records(pages) if r["entity"] in ENTITIES
    }

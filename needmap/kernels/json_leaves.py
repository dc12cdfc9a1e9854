"""Flatten JSON of arbitrary structure and depth, which cannot be parsed with a fixed schema."""

from __future__ import annotations

import json
from typing import Any, NoReturn

_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
}


def record_leaves(text: str | None) -> tuple[int, list[tuple]] | None:
    """Return the record count and flattened leaf values of ``text``, or None if it is not valid JSON.

    Each leaf is (record number, dotted path, JSON type, text value, numeric value). If a record has duplicate paths,
    the last value is kept.
    """
    try:
        document = json.loads(
            text or "",
            parse_int=float,
            parse_constant=_reject_constant,
            object_pairs_hook=_deduplicate_keys,
        )
    except (ValueError, RecursionError):
        return None
    records = (
        document
        if isinstance(document, list)
        else [document] if isinstance(document, dict) else []
    )
    leaves = []
    for record_number, record in enumerate(records, 1):
        values_by_path = {}
        stack = list(record.items()) if isinstance(record, dict) else []
        while stack:
            path, value = stack.pop()
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", child) for key, child in value.items()]
            else:
                values_by_path.setdefault(path, value)
        leaves += [
            (record_number, _encode_utf8(path), *_to_typed_value(value))
            for path, value in values_by_path.items()
        ]
    return len(records), leaves


def _to_typed_value(value: Any) -> tuple[str, bytes | None, float | None]:
    json_type = _JSON_TYPES[type(value)]
    text = (
        _encode_utf8(value)
        if json_type == "string"
        else _encode_utf8(str(value).lower()) if json_type == "boolean" else None
    )
    return json_type, text, value if json_type == "number" else None


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing unpaired surrogates, which JSON escapes allow but UTF-8 cannot represent."""
    return text.encode(errors="replace")


def _deduplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    members = dict(pairs)
    if len(members) < len(pairs):
        for key, _ in pairs:
            members[key] = members.pop(key)
    return members


def _reject_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")

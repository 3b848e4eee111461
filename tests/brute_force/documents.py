import json
import re
from datetime import datetime

INVALID = object()
ABSENT = object()

_TYPES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}


def _reject_duplicate_keys(pairs):
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject_constant(constant):
    raise ValueError(constant)


def strict_json(text):
    try:
        text = text.decode() if isinstance(text, bytes) else text
        return json.loads(
            text,
            object_pairs_hook=_reject_duplicate_keys,
            parse_constant=_reject_constant,
        )
    except (ValueError, TypeError):
        return INVALID


def find(value, *path):
    for key in path:
        in_object = isinstance(key, str) and isinstance(value, dict) and key in value
        in_array = isinstance(key, int) and isinstance(value, list) and key < len(value)
        if not in_object and not in_array:
            return ABSENT
        value = value[key]
    return value


def type_name(value):
    return "absent" if value is ABSENT else _TYPES.get(type(value), "number")


def string(value, *path):
    value = find(value, *path)
    return value if isinstance(value, str) else None


def scalar_text(value, *path):
    value = find(value, *path)
    return json.dumps(value) if isinstance(value, int | float) else string(value)


def integer(value, *path):
    value = find(value, *path)
    if isinstance(value, str) and value.isascii() and value.isdigit():
        value = int(value)
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def elements(value, *path):
    value = find(value, *path)
    return value if isinstance(value, list) else []


def parse_iso_time(text, fraction=r"\.\d{1,6}"):
    pattern = rf"(\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d({fraction})?)(Z|[+-]\d\d:\d\d)?"
    try:
        return datetime.fromisoformat(re.fullmatch(pattern, text, re.ASCII)[1])
    except (ValueError, TypeError):
        return None


def parse_post_date(text):
    if not re.fullmatch(
        r"([A-Z][a-z]{2} ){2}\d\d (\d\d[: ]){3}[+-]\d{4} \d{4}", text or ""
    ):
        timestamp = parse_iso_time(text, fraction=r"\.\d+")
        return timestamp and timestamp.date()
    try:
        return datetime.strptime(text[:20] + text[26:], "%a %b %d %H:%M:%S %Y").date()
    except ValueError:
        return None

"""Plain-Python readings of the text layouts, used as test oracles.

A character scanner that toggles on every double quote splits a record on
the commas outside quoted parts; everything else follows the layouts'
rules one line at a time.
"""

from __future__ import annotations

import datetime
import re

from blotter.schema import CODE_PREFIXED, DISTRICT_PREFIXED, INCIDENT_FIELDS

MIN_FIELDS = 19
_SPACE = " \t\n\x0b\f\r"


def split_fields(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def unquote(raw: str | None) -> str | None:
    if raw is None:
        return None
    if len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"':
        raw = raw[1:-1].replace('""', '"')
    return raw or None


def to_long(text: str | None) -> int | None:
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    value = int(text)
    return value if -(1 << 63) <= value < (1 << 63) else None


def reason(record: str) -> str | None:
    if record.count('"') % 2 == 1:
        return "unbalanced_quotes"
    if len(split_fields(record)) < MIN_FIELDS:
        return "too_few_fields"
    return None


def incident_values(record: str) -> dict:
    raw = split_fields(record)
    values = {name: unquote(raw[i]) if i < len(raw) else None for i, name in enumerate(INCIDENT_FIELDS)}
    values["incident_id"] = to_long(values["incident_id"])
    return values


def is_header(values: dict) -> bool:
    return "Date" in (values.get("date_text") or "") or "Year" in (values.get("year_text") or "")


def segment_values(segment: str, names: list[str]) -> dict:
    raw = split_fields(segment) if segment else []
    return {name: unquote(raw[i]) if i < len(raw) else None for i, name in enumerate(names)}


def joined_reason(line: str) -> str | None:
    parts = line.split("\t")
    if len(parts) != 3:
        return "bad_segments"
    return reason(parts[1])


def joined_values(line: str) -> dict:
    district, incident, code = line.split("\t")
    values = segment_values(district, DISTRICT_PREFIXED)
    values.update(incident_values(incident))
    values.update(segment_values(code, CODE_PREFIXED))
    values["no_district"] = district == ""
    values["no_code"] = code == ""
    return values


def month_bin(date_text: str | None) -> int | None:
    if date_text is None:
        return None
    part = date_text.split(" ", 1)[0]
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", part)
    if not m:
        return None
    try:
        return datetime.date(int(m.group(3)), int(m.group(1)), int(m.group(2))).month - 1
    except ValueError:
        return None


def year(year_text: str | None) -> int | None:
    if year_text is None:
        return None
    text = year_text.strip(_SPACE)
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(1 << 31) <= value < (1 << 31) else None


def year_bucket(y: int | None) -> int:
    return y - 2001 if y is not None and 2001 <= y <= 2004 else 4


def arrest_label(values: dict) -> str:
    arrest, domestic = values.get("arrest"), values.get("domestic")
    if arrest in ("TRUE", "FALSE", "True", "False") and domestic is not None and domestic.lower() == "true":
        return arrest
    return "Unknown"

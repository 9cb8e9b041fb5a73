"""Brute-force Python statement of the raw-line rules, used to test the Spark plans."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from decimal import Decimal, InvalidOperation

NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
WS = " \t\n\x0b\f\r"
INT64 = (-(2**63), 2**63 - 1)
INT32 = (-(2**31), 2**31 - 1)


def _reject(_):
    raise ValueError("not JSON")


def parse_object(text: str):
    """The object when the trimmed text is exactly one JSON object, else None."""
    s = text.strip(WS)
    if not s:
        return None
    try:
        v = json.loads(s, parse_float=Decimal, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def is_blank(text: str) -> bool:
    return text.strip(WS) == ""


def _number(v):
    """Decimal of a JSON number or numeric text; None otherwise."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, Decimal)):
        return Decimal(v)
    if isinstance(v, float):
        return Decimal(repr(v))
    if isinstance(v, str) and NUMBER.match(v.strip(" ")):
        try:
            return Decimal(v.strip(" "))
        except InvalidOperation:
            return None
    return None


def instant(v):
    if v is None or isinstance(v, (bool, dict, list)):
        return None
    d = _number(v)
    if d is not None:
        ms = d if d > 10**12 else d * 1000
        out = int(ms)  # truncates toward zero
        return out if INT64[0] <= out <= INT64[1] else None
    if isinstance(v, str):
        s = v.strip(" ")
        try:
            dt = datetime.fromisoformat(s)
        except ValueError:
            return None
        if dt.tzinfo is None:
            dt = dt.replace(tzinfo=timezone.utc)
        secs = dt.timestamp()
        return int(secs) * 1000 if secs >= 0 else -int(-secs) * 1000
    return None


def measure(v):
    d = _number(v)
    return None if d is None else float(d)


def int_measure(v):
    d = _number(v)
    if d is None:
        return None
    out = int(d)
    return out if INT32[0] <= out <= INT32[1] else None


def text(v):
    return v if isinstance(v, str) else None


def accelerometer_rows(lines):
    out = []
    for r in lines:
        if r["feed"] != "accelerometer":
            continue
        o = parse_object(r["value"])
        if o is None:
            continue
        ts = o["timestamp"] if "timestamp" in o else o.get("timeStamp")
        out.append((r["line_id"], text(o.get("user")), instant(ts), measure(o.get("x")), measure(o.get("y")),
                    measure(o.get("z")), r["ingest_date"]))
    return out


def step_rows(lines):
    out = []
    for r in lines:
        if r["feed"] != "step_trainer":
            continue
        o = parse_object(r["value"])
        if o is None:
            continue
        out.append((r["line_id"], instant(o.get("sensorReadingTime")), text(o.get("serialNumber")),
                    int_measure(o.get("distanceFromObject")), r["ingest_date"]))
    return out


CUSTOMER_TEXT = ("customerName", "email", "phone", "birthDay", "serialNumber")
CUSTOMER_INSTANTS = ("registrationDate", "lastUpdateDate", "shareWithResearchAsOfDate",
                     "shareWithPublicAsOfDate", "shareWithFriendsAsOfDate")


def customer_rows(lines):
    out = []
    for r in lines:
        if r["feed"] != "customer":
            continue
        o = parse_object(r["value"])
        if o is None:
            continue
        out.append((r["line_id"], *[text(o.get(c)) for c in CUSTOMER_TEXT],
                    *[instant(o.get(c)) for c in CUSTOMER_INSTANTS], r["ingest_date"]))
    return out


def quarantine_rows(lines):
    out = []
    for r in lines:
        if is_blank(r["value"]) or parse_object(r["value"]) is not None:
            continue
        s = r["value"].strip(WS)
        reason = "malformed"
        try:
            _, end = json.JSONDecoder().raw_decode(s)
            first, _ = json.JSONDecoder().raw_decode(s)
            if isinstance(first, dict) and s[end:].strip(WS):
                reason = "trailing_text"
        except ValueError:
            pass
        out.append((r["line_id"], r["feed"], r["ingest_date"], r["file_name"], r["line_no"], r["value"], reason))
    return out


def kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, str):
        return "text"
    if isinstance(v, bool):
        return "other"
    if isinstance(v, (int, float, Decimal)):
        return "number"
    return "other"


def field_inventory_rows(lines):
    acc: dict[tuple[str, str], list[int]] = {}
    for r in lines:
        o = parse_object(r["value"])
        if o is None:
            continue
        for k, v in o.items():
            row = acc.setdefault((r["feed"], k), [0, 0, 0, 0, 0])
            row[0] += 1
            row[{"null": 1, "text": 2, "number": 3, "other": 4}[kind(v)]] += 1
    return [(f, k, *counts) for (f, k), counts in acc.items()]


def validate_rows(lines):
    acc: dict[str, dict] = {}
    for r in lines:
        a = acc.setdefault(r["file_name"], {"feed": r["feed"], "n": 0, "blank": 0, "bad": 0, "first": None})
        a["n"] += 1
        if is_blank(r["value"]):
            a["blank"] += 1
        elif parse_object(r["value"]) is None:
            a["bad"] += 1
            a["first"] = r["line_no"] if a["first"] is None else min(a["first"], r["line_no"])
    return [(f, a["feed"], a["n"], a["blank"], a["bad"], a["first"], a["bad"] == 0) for f, a in acc.items()]

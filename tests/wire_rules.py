"""A plain-Python statement of the wire-message rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import json
import re

KEYS = ["create_time", "bid", "campaign_id", "custom_track", "group_id", "job_id", "publisher_id", "ts"]
INT_KEYS = ["bid", "campaign_id", "group_id", "job_id", "publisher_id"]
TS = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def parse_ts(text):
    if text is None or not TS.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def is_int(x, bits=64):
    return x is None or (isinstance(x, int) and not isinstance(x, bool) and -2 ** (bits - 1) <= x < 2 ** (bits - 1))


def check(value: bytes | None):
    """Returns (reason or None, decoded dict or None)."""
    if value is None:
        return "not_json", None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    if any(k not in obj for k in KEYS):
        return "missing_key", obj
    if obj["create_time"] is None:
        return "null_create_time", obj
    if not isinstance(obj["create_time"], str) or not is_int(obj["bid"], 32) \
            or not all(is_int(obj[k]) for k in INT_KEYS):
        return "bad_type", obj
    for k in ("custom_track", "ts"):
        if obj[k] is not None and not isinstance(obj[k], str):
            return "bad_type", obj
    if obj["ts"] is not None and parse_ts(obj["ts"]) is None:
        return "bad_ts", obj
    return None, obj

"""A plain-Python reading of landing lines, written from the rules, to check the Spark operators."""

from __future__ import annotations

import datetime as dt
import json
import re

FIELDS = ("user_id", "event_type", "timestamp", "product_id", "category", "price")
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")
BLANK = re.compile(r"[ \t\n\x0b\f\r]*")


class _Num:
    def __init__(self, text, whole):
        self.text, self.whole = text, whole


def _parse(line):
    try:
        obj = json.loads(
            line,
            parse_int=lambda s: _Num(s, True),
            parse_float=lambda s: _Num(s, False),
            parse_constant=lambda s: (_ for _ in ()).throw(ValueError(s)),
        )
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _timestamp(value):
    """(readable, value) for a present, non-null timestamp."""
    if isinstance(value, _Num):
        if not value.whole:
            return False, None
        return True, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(value.text))
    if not isinstance(value, str):
        return False, None
    m = ISO.fullmatch(value)
    if not m:
        return False, None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or ".0")[1:].ljust(6, "0")))
    except ValueError:
        return False, None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return True, t


def _text(value):
    if value is None:
        return None
    if isinstance(value, _Num):
        return value.text
    if isinstance(value, str):
        return value
    return json.dumps(value)


def read_line(line):
    """(status, bad_fields, fields) for one line."""
    if BLANK.fullmatch(line):
        return "blank", [], None
    obj = _parse(line)
    if obj is None:
        return "malformed", [], dict.fromkeys(FIELDS)
    bad = []
    fields = {f: _text(obj.get(f)) for f in ("user_id", "event_type", "product_id", "category")}
    ts = obj.get("timestamp")
    fields["timestamp"] = None
    if ts is not None:
        ok, fields["timestamp"] = _timestamp(ts)
        if not ok:
            bad.append("timestamp")
    price = obj.get("price")
    fields["price"] = None
    if price is not None:
        if isinstance(price, _Num):
            fields["price"] = float(price.text)
        else:
            bad.append("price")
    bad.sort()
    return ("bad_value" if bad else "ok"), bad, fields

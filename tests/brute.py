"""Plain-Python versions of a few jobs, read straight from Parquet, to check the Spark jobs against."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
import struct

import pyarrow.parquet as pq

NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _naive(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def table(folder, name):
    """Rows as dicts; timestamps as naive UTC datetimes, as Spark returns them in a UTC session."""
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    return [{k: _naive(v) for k, v in r.items()} for r in rows]


def distinct_records(folder, name):
    seen = {}
    for r in table(folder, name):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def decode_alerts(folder):
    out = {}
    for r in distinct_records(folder, "alert_records"):
        v = r["value"]
        ok = v is not None and len(v) == 8
        out[(r["topic"], r["partition"], r["offset"])] = (
            None if r["key"] is None else r["key"].decode("utf-8"),
            struct.unpack(">d", v)[0] if ok else None,
            "ok" if ok else "bad_value",
        )
    return out


def _obj(raw):
    if raw is None:
        return None
    try:
        text = raw.decode("utf-8")
        v = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, UnicodeDecodeError):
        return None
    return v if isinstance(v, dict) else None


def decode_metric(r):
    k, v = _obj(r["key"]), _obj(r["value"])
    key_ok = k is not None and all(k.get(f) is None or isinstance(k.get(f), str) for f in ("host", "level"))
    count = v.get("count") if v else None
    rate = v.get("rate") if v else None
    count_ok = isinstance(count, int) and not isinstance(count, bool)
    rate_ok = isinstance(rate, (int, float)) and not isinstance(rate, bool) and math.isfinite(rate)
    status = "ok" if key_ok and v is not None and count_ok and rate_ok else ("bad_key" if not key_ok else "bad_value")
    host = k.get("host") if k and isinstance(k.get("host"), str) else None
    level = k.get("level") if k and isinstance(k.get("level"), str) else None
    return host, level, count if count_ok else None, float(rate) if rate_ok else None, status

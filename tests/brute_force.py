"""Plain-Python versions of the stream rules, row by row, for checking the Spark jobs."""

import json
import math
import unicodedata

import numpy as np
import pyarrow.parquet as pq

TEXT_FIELDS = ["timestamp", "operator", "network", "provider", "activity", "postal_code", "status"]
FLOAT_FIELDS = ["signal", "precision"]


def load(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        if math.isnan(v):
            return '"NaN"'
        if math.isinf(v):
            return '"Infinity"' if v > 0 else '"-Infinity"'
        return repr(v)
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def _float32(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(np.float32(v))
    return None


def decode(data: bytes):
    """The nine fields of a payload; all None unless it is one JSON object."""
    text = data.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {f: None for f in TEXT_FIELDS + FLOAT_FIELDS}
    out = {f: _text(obj.get(f)) for f in TEXT_FIELDS}
    out.update({f: _float32(obj.get(f)) for f in FLOAT_FIELDS})
    return out


def decoded_records(data_dir):
    rows = []
    for r in load(data_dir, "stream_records"):
        d = decode(r["data"])
        d.update(seq_no=r["seq_no"], arrival_ts=r["arrival_ts"], partition_key=r["partition_key"])
        rows.append(d)
    return rows


def is_clean(r):
    if any(r[f] is None for f in ["operator", "postal_code", "signal", "precision", "status"]):
        return False
    if math.isnan(r["signal"]) or math.isnan(r["precision"]):
        return False
    return len(r["postal_code"].strip(" ")) > 0


def clean_rows(data_dir):
    return [r for r in decoded_records(data_dir) if is_clean(r)]


def mean(values):
    return sum(values) / len(values)


def group(rows, key):
    out = {}
    for r in rows:
        out.setdefault(key(r), []).append(r)
    return out


def canonical(name):
    return unicodedata.normalize("NFC", name.strip()).lower()

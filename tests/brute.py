"""Plain-Python versions of the dimension loads, applied row by row in load order."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

OPEN_END = dt.datetime(9999, 12, 31)


def null_low(v):
    return (0, "") if v is None else (1, v)


def naive(ts):
    if ts is None:
        return None
    if hasattr(ts, "to_pydatetime"):
        ts = ts.to_pydatetime()
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def records(pdf):
    out = []
    for r in pdf.to_dict("records"):
        out.append({k: (naive(v) if isinstance(v, (dt.datetime,)) or hasattr(v, "tz_localize") else (None if v != v else v)) for k, v in r.items()})
    return out


def _batches(rows):
    return sorted({r["batch_id"] for r in rows})


def _ordered(rows, tiebreak):
    return sorted(rows, key=lambda r: (r["customer_id"], r["updated_at"], tuple(null_low(r[c]) for c in tiebreak)))


def scd2(rows, tracked):
    """{customer_id: [ {values..., valid_from, valid_to} ]} after every batch in order."""
    dim: dict = {}
    for b in _batches(rows):
        batch = [r for r in rows if r["batch_id"] == b]
        for key, group in groupby(_ordered(batch, tracked), key=lambda r: r["customer_id"]):
            for r in group:
                versions = dim.setdefault(key, [])
                cur = versions[-1] if versions else None
                vals = tuple(r[c] for c in tracked)
                if cur is not None:
                    if r["updated_at"] < cur["valid_from"]:
                        continue
                    if cur["vals"] == vals:
                        continue
                    if r["updated_at"] == cur["valid_from"]:
                        cur["vals"] = vals
                        continue
                    cur["valid_to"] = r["updated_at"]
                versions.append({"vals": vals, "valid_from": r["updated_at"], "valid_to": OPEN_END})
    out = set()
    for key, versions in dim.items():
        for i, v in enumerate(versions):
            out.add((key, *v["vals"], v["valid_from"], v["valid_to"], i == len(versions) - 1))
    return out


def scd1(rows, attrs):
    table: dict = {}
    for b in _batches(rows):
        batch = [r for r in rows if r["batch_id"] == b]
        for key, group in groupby(_ordered(batch, attrs), key=lambda r: r["customer_id"]):
            for r in group:
                vals = tuple(r[c] for c in attrs)
                cur = table.get(key)
                if cur is None:
                    table[key] = {"vals": vals, "updated_at": r["updated_at"], "modified_at": r["extracted_at"]}
                    continue
                if r["updated_at"] < cur["updated_at"] or cur["vals"] == vals:
                    continue
                table[key] = {"vals": vals, "updated_at": r["updated_at"], "modified_at": r["extracted_at"]}
    return {(k, *v["vals"], v["updated_at"], v["modified_at"]) for k, v in table.items()}


def scd3(rows, attrs):
    table: dict = {}
    for b in _batches(rows):
        batch = [r for r in rows if r["batch_id"] == b]
        for key, group in groupby(_ordered(batch, attrs), key=lambda r: r["customer_id"]):
            for r in group:
                cur = table.get(key)
                if cur is None:
                    table[key] = {"last": r["updated_at"], **{a: (r[a], None, None) for a in attrs}}
                    continue
                if r["updated_at"] < cur["last"]:
                    continue
                cur["last"] = r["updated_at"]
                for a in attrs:
                    value, prev, when = cur[a]
                    if r[a] != value:
                        cur[a] = (r[a], value, r["updated_at"])
    out = set()
    for k, v in table.items():
        row = [k]
        for a in attrs:
            row += list(v[a])
        out.add(tuple(row))
    return out

"""A one-change-at-a-time replay of a change log: the brute-force answer the tests compare with."""

from __future__ import annotations

import datetime as dt
import json

COLUMNS = ("requestid", "details", "duedate", "fulfilled")


def lsn_num(lsn: str) -> int:
    hi, lo = lsn.split("/")
    return int(hi, 16) * 2 ** 32 + int(lo, 16)


def _typed(name, value):
    if value is None:
        return None
    if name == "duedate":
        try:
            return dt.date.fromisoformat(value)
        except (TypeError, ValueError):
            return None
    return value


def sequential_replay(log_rows, initial=None, as_of=None):
    """``log_rows``: iterable of (lsn, data). Returns (replica dict, rejected list)."""
    seen, txs = set(), []
    for lsn, data in log_rows:
        if lsn in seen:
            continue
        seen.add(lsn)
        num = lsn_num(lsn)
        if as_of is not None and num > as_of:
            continue
        txs.append((num, json.loads(data)))
    txs.sort(key=lambda t: t[0])
    rep = {k: dict(v) for k, v in (initial or {}).items()}
    rejected = []
    for num, tx in txs:
        for pos, ch in enumerate(tx.get("change") or []):
            if ch.get("table") != "itrequests" or ch.get("kind") not in ("insert", "update", "delete"):
                continue
            kind = ch["kind"]
            if kind == "insert":
                row = dict(zip(ch.get("columnnames") or [], ch.get("columnvalues") or []))
                key = row.get("requestid")
                if key is None:
                    continue
                if key in rep:
                    rejected.append((num, pos, kind, key, "duplicate_key"))
                else:
                    rep[key] = {c: _typed(c, row.get(c)) for c in COLUMNS}
                continue
            old = ((ch.get("oldkeys") or {}).get("keyvalues") or [None])[0]
            if kind == "delete":
                rep.pop(old, None)
                continue
            vals = dict(zip(ch.get("columnnames") or [], ch.get("columnvalues") or []))
            if old not in rep:
                continue
            new = vals.get("requestid", old)
            if new is None:
                continue
            if new != old and new in rep:
                rejected.append((num, pos, kind, new, "duplicate_key"))
                continue
            row = dict(rep.pop(old))
            for c in COLUMNS:
                if c in vals:
                    row[c] = _typed(c, vals[c])
            row["requestid"] = new
            rep[new] = row
    return rep, rejected

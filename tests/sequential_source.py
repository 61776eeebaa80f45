"""The source table behind a change log, followed one change at a time: each change succeeds."""

import json

from tests.sequential_replay import COLUMNS, _typed, lsn_num


def sequential_source(log_rows):
    """``log_rows``: iterable of (lsn, data). Returns {requestid: {column: value}} with known columns only."""
    table = {}
    for _, data in sorted({lsn_num(lsn): data for lsn, data in log_rows}.items()):
        for change in json.loads(data).get("change") or []:
            if change.get("table") != "itrequests" or change.get("kind") not in ("insert", "update", "delete"):
                continue
            listed = {c: _typed(c, v) for c, v in zip(change.get("columnnames") or [], change.get("columnvalues") or [])}
            if change["kind"] == "insert":
                if listed.get("requestid") is not None:
                    table[listed["requestid"]] = {c: listed.get(c) for c in COLUMNS}
                continue
            old = change["oldkeys"]["keyvalues"][0]
            new = listed.get("requestid", old)
            if change["kind"] == "delete":
                table.pop(old, None)
            elif new is not None:
                table[new] = table.pop(old, {}) | listed | {"requestid": new}
    return table


def expected_problems(replica, source):
    """The requests in which ``replica`` departs from ``source``, with what is wrong."""
    problems = {}
    for key in replica.keys() | source.keys():
        if key not in replica:
            problems[key] = "missing"
        elif key not in source:
            problems[key] = "extra"
        elif any(replica[key][c] != v for c, v in source[key].items()):
            problems[key] = "differs"
    return problems

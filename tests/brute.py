"""Plain-Python models of the landed-record rules, used to check the Spark plans on small data."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import json
import re

import pyarrow.parquet as pq


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


class _Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def parse(text):
    if text is None:
        return None
    try:
        return json.loads(text, object_pairs_hook=_no_dups, parse_float=decimal.Decimal)
    except (ValueError, _Dup):
        return None


def _plain(v):
    if isinstance(v, decimal.Decimal):
        if v == v.to_integral_value():
            return int(v)
        return float(v)
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def canonical(v) -> str:
    return json.dumps(_plain(v), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


_ISO = re.compile(r"^\d{4}(-\d{2}(-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?)?)?$")


def instant(text):
    if not isinstance(text, str) or not _ISO.match(text):
        return None
    t = text
    if len(t) == 4:
        t += "-01-01"
    elif len(t) == 7:
        t += "-01"
    if len(t) == 10:
        t += "T00:00:00"
    t = t.replace("Z", "+00:00")
    m = re.match(r"^(.*T\d{2}:\d{2}(?::\d{2})?)(\.\d+)?(.*)$", t)
    frac = (m.group(2) or "")[:7]
    try:
        v = dt.datetime.fromisoformat(m.group(1) + frac + m.group(3))
    except ValueError:
        return None
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _naive(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def landed_records(landing_rows: list[dict]) -> list[dict]:
    out = []
    for row in landing_rows:
        if row["status"] != "SUCCESS":
            continue
        doc = parse(row["body"])
        if not isinstance(doc, dict) or not isinstance(doc.get("entry"), list):
            continue
        for pos, e in enumerate(doc["entry"]):
            res = e.get("resource") if isinstance(e, dict) else None
            if not isinstance(res, dict) or res.get("id") is None:
                continue
            rid = res["id"] if isinstance(res["id"], str) else canonical(res["id"])
            meta = res.get("meta") if isinstance(res.get("meta"), dict) else {}
            flu = meta.get("lastUpdated")
            flu = flu if isinstance(flu, str) or flu is None else canonical(flu)
            text = canonical(res)
            ext = _naive(row["extraction_timestamp"])
            out.append({
                "resource_type": row["resource_type"], "resource_id": rid, "resource_json": text,
                "record_hash": sha(text), "fhir_last_updated": flu, "extraction_timestamp": ext,
                "source_time": instant(flu) or ext, "source_file": row["source_file"],
                "page_number": row["page_number"], "batch_date": row["batch_date"], "entry_pos": pos,
                "api_url_or_params": row["api_url_or_params"],
            })
    return out


def current_history(history_rows: list[dict]) -> dict:
    best = {}
    for r in history_rows:
        if r["resource_id"] is None:
            continue
        k = (r["resource_type"], r["resource_id"])
        rank = (r["version"] is not None, r["version"] or 0, _naive(r["extraction_timestamp"]), r["record_hash"] or "",
                _naive(r["valid_from"]), r["resource_json"] or "")
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def load(history_rows: list[dict], records: list[dict], as_of: dt.datetime) -> list[dict]:
    """New versions of one load, by the rules: stage per (key, hash), skip stale, drop repeats."""
    staged = {}
    for r in records:
        k = (r["resource_type"], r["resource_id"], r["record_hash"])
        rank = (r["extraction_timestamp"], r["source_file"] or "", r["page_number"] or 0)
        if k not in staged or rank > staged[k][0]:
            staged[k] = (rank, r)
    by_key = {}
    for (t, i, _), (_, r) in staged.items():
        by_key.setdefault((t, i), []).append(r)
    cur = current_history([r for r in history_rows if r["version"] is not None])
    new = []
    for key, rows in by_key.items():
        rows.sort(key=lambda r: (r["source_time"], r["extraction_timestamp"], r["record_hash"]))
        c = cur.get(key)
        if c is not None:
            c_order = (instant(c["fhir_last_updated"]) or _naive(c["extraction_timestamp"]),
                       _naive(c["extraction_timestamp"]), c["record_hash"])
            rows = [r for r in rows if (r["source_time"], r["extraction_timestamp"], r["record_hash"]) > c_order]
        prev = c["record_hash"] if c is not None else None
        version = c["version"] if c is not None else 0
        for r in rows:
            if r["record_hash"] == prev:
                continue
            version += 1
            prev = r["record_hash"]
            new.append({"resource_type": key[0], "resource_id": key[1], "version": version,
                        "record_hash": r["record_hash"], "fhir_last_updated": r["fhir_last_updated"],
                        "valid_from": as_of, "extraction_timestamp": r["extraction_timestamp"],
                        "resource_json": r["resource_json"]})
    return new


def version_history(records: list[dict]) -> list[tuple]:
    by_key = {}
    for r in records:
        by_key.setdefault((r["resource_type"], r["resource_id"]), set()).add(
            (r["source_time"], r["extraction_timestamp"], r["record_hash"]))
    out = []
    for key, items in by_key.items():
        kept = []
        for st, ext, h in sorted(items):
            if kept and kept[-1][1] == h:
                continue
            kept.append((st, h))
        for n, (st, h) in enumerate(kept, start=1):
            nxt = kept[n][0] if n < len(kept) else None
            out.append((key[0], key[1], n, h, st, nxt))
    return out


def replay(history_rows: list[dict], records: list[dict], runs: list[dict]) -> list[dict]:
    """Loads applied one at a time: each record joins the latest scheduled run started at or
    before its extraction, and runs load in start order."""
    import bisect
    sched = sorted((r for r in runs if r["run_kind"] == "schedule"), key=lambda r: (_naive(r["started_at"]), r["run_id"]))
    starts = [_naive(r["started_at"]) for r in sched]
    by_run: dict[int, list[dict]] = {}
    for rec in records:
        i = bisect.bisect_right(starts, rec["extraction_timestamp"]) - 1
        if i >= 0:
            by_run.setdefault(i, []).append(rec)
    rows = list(history_rows)
    out = []
    for i in sorted(by_run):
        new = load(rows, by_run[i], starts[i])
        rows.extend(new)
        out.extend(new)
    return out


_PATH = re.compile(r"^/landing/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/page_([0-9]+)\.json$")


def _is_object(text):
    return isinstance(text, str) and re.match(r"^[ \t\r\n]*\{", text) is not None and parse(text) is not None


def _next_url(doc):
    links = doc.get("link") if isinstance(doc, dict) else None
    if not isinstance(links, list):
        return None
    for link in links:
        if isinstance(link, dict) and link.get("relation") == "next":
            return link.get("url")
    return None


def chain_walks(landing_rows: list[dict]) -> list[tuple]:
    """Walk each fetch from page 1 one link at a time, remembering visited pages."""
    pages = {}
    for r in landing_rows:
        if r["status"] != "SUCCESS" or r["source_file"] is None:
            continue
        m = _PATH.match(r["source_file"])
        if not m:
            continue
        fetch = (m.group(1), r["resource_type"], r["batch_date"], _naive(r["extraction_timestamp"]).date())
        ident = (r["api_url_or_params"], r["page_number"], _naive(r["extraction_timestamp"]), r["body"])
        pages.setdefault(fetch, {})[ident] = r
    out = []
    for fetch, found in pages.items():
        by_url = {}
        for ident in sorted(found, key=lambda i: (i[1], i[2], sha(i[3] or ""))):
            if ident[0] is not None and ident[0] not in by_url:
                by_url[ident[0]] = ident
        firsts = sorted((i for i in found if i[1] == 1), key=lambda i: (i[2], i[0] or "", sha(i[3] or "")))
        if not firsts:
            continue
        cur = firsts[0]
        visited, cycle, dangling = set(), False, False
        while cur is not None:
            visited.add(cur)
            body = cur[3]
            if not _is_object(body):
                break
            nxt = _next_url(parse(body))
            if nxt is None:
                break
            if nxt not in by_url:
                dangling = True
                break
            if by_url[nxt] in visited:
                cycle = True
                break
            cur = by_url[nxt]
        out.append((*fetch, len(visited), len(found) - len(visited), cycle, dangling))
    return out

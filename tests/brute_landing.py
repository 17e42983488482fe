"""Plain-Python models of the landing-row jobs, written from the rules, for small tables."""

from __future__ import annotations

import datetime as dt
import re

from tests.brute import _PATH, _is_object, _naive, _next_url, canonical, instant, parse, sha

TYPES = ("Patient", "Encounter", "Observation", "Condition")
COLS = ("resource_type", "batch_date", "page_number", "api_url_or_params", "extraction_timestamp",
        "save_timestamp", "status", "error_message", "body", "source_file")


def _row_key(r, skip=()):
    return tuple(_naive(r[c]) if c.endswith("timestamp") else r[c] for c in COLS if c not in skip)


def distinct_rows(rows, skip=()):
    seen, out = set(), []
    for r in rows:
        k = _row_key(r, skip)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def entry_count(body):
    doc = parse(body)
    if isinstance(doc, dict) and isinstance(doc.get("entry"), list):
        return len(doc["entry"])
    return 0


def audit_log(rows):
    out = []
    for r in distinct_rows(rows):
        ok = r["status"] == "SUCCESS"
        err = r["error_message"][:1000] if (not ok and r["error_message"] is not None) else None
        out.append((r["resource_type"], r["batch_date"], r["page_number"], r["api_url_or_params"],
                    _naive(r["extraction_timestamp"]), _naive(r["save_timestamp"]),
                    entry_count(r["body"]) if ok else 0, r["status"], err))
    return out


def failed_calls(rows):
    return [(r["resource_type"], r["batch_date"], r["page_number"], _naive(r["extraction_timestamp"]),
             None if r["error_message"] is None else r["error_message"][:1000])
            for r in distinct_rows(rows) if r["status"] == "FAILED"]


def call_urls(rows):
    keys = set()
    for r in rows:
        keys.add((r["resource_type"], r["batch_date"], r["page_number"], _naive(r["extraction_timestamp"]),
                  r["api_url_or_params"], r["error_message"]))
    out = []
    for k in keys:
        url, err = k[4], k[5]
        if url is not None:
            m = re.match(r"^(https?://[^ ]+)", url)
            call = m.group(1) if m else ""
        elif err is not None:
            m = re.search(r"(https?://[^ ]+)", err)
            call = m.group(1) if m else None
        else:
            call = None
        out.append((*k, call))
    return out


def latest_successful_call(rows):
    best = {}
    for r in rows:
        if r["status"] != "SUCCESS":
            continue
        k = (_naive(r["extraction_timestamp"]), r["api_url_or_params"] or "")
        if r["resource_type"] not in best or k > best[r["resource_type"]][0]:
            best[r["resource_type"]] = (k, r)
    out = []
    for t, (k, r) in best.items():
        ts = k[0]
        out.append((t, r["api_url_or_params"], ts, ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ")))
    return out


def page_stats(rows):
    out = {}
    for r in rows:
        if r["status"] != "SUCCESS":
            continue
        k = (r["api_url_or_params"], _naive(r["extraction_timestamp"]))
        ok = _is_object(r["body"])
        doc = parse(r["body"]) if ok else None
        stats = (r["resource_type"], r["batch_date"], r["page_number"], ok, entry_count(r["body"]) if ok else 0,
                 _next_url(doc) if ok else None)
        # copies of one fetch that disagree: keep the greatest stats, nulls lowest
        rank = tuple((v is not None, v) for v in stats)
        if k not in out or rank > out[k][0]:
            out[k] = (rank, (*k, *stats))
    return [v[1] for v in out.values()]


def flatten_bundle(rows):
    out = []
    for r in rows:
        if r["status"] != "SUCCESS":
            continue
        head = (r["resource_type"], r["batch_date"], r["page_number"], _naive(r["extraction_timestamp"]),
                r["source_file"])
        doc = parse(r["body"])
        entries = doc.get("entry") if isinstance(doc, dict) else None
        if not isinstance(entries, list) or not entries:
            out.append((*head, None, None))
            continue
        for i, e in enumerate(entries):
            res = e.get("resource") if isinstance(e, dict) else None
            out.append((*head, i, None if res is None else canonical(res)))
    return out


def _text(v):
    return v if isinstance(v, str) or v is None else canonical(v)


def resource_envelope(rows):
    out = []
    for r in rows:
        if r["status"] != "SUCCESS":
            continue
        doc = parse(r["body"])
        entries = doc.get("entry") if isinstance(doc, dict) else None
        for e in entries if isinstance(entries, list) else []:
            res = e.get("resource") if isinstance(e, dict) else None
            if res is None:
                continue
            get = res.get if isinstance(res, dict) else (lambda k: None)
            meta = get("meta")
            flu = meta.get("lastUpdated") if isinstance(meta, dict) else None
            out.append((r["resource_type"], _text(get("id")), _text(get("resourceType")), _text(flu),
                        sha(canonical(res)), _naive(r["extraction_timestamp"]), r["api_url_or_params"],
                        r["source_file"]))
    return out


def source_file_lineage(rows):
    keys = {(r["source_file"], r["resource_type"], r["batch_date"], r["page_number"])
            for r in rows if r["source_file"] is not None}
    out = []
    for sf, t, d, p in keys:
        m = _PATH.match(sf)
        if m:
            try:
                pd_ = dt.date.fromisoformat(m.group(3))
            except ValueError:
                pd_ = None
            parts = (m.group(1), m.group(2), pd_, int(m.group(4)))
            consistent = parts[1] == t and parts[2] == d and parts[3] == p
        else:
            parts, consistent = (None, None, None, None), False
        out.append((sf, t, d, p, *parts, bool(consistent)))
    return out


def duplicate_landing_report(rows):
    groups = {}
    for r in rows:
        if r["status"] != "SUCCESS":
            continue
        groups.setdefault(_row_key(r, ("save_timestamp",)), []).append(r)
    out = []
    for g in groups.values():
        if len(g) < 2:
            continue
        saves = [_naive(r["save_timestamp"]) for r in g if r["save_timestamp"] is not None]
        first, last = (min(saves), max(saves)) if saves else (None, None)
        r = g[0]
        late = None if first is None else last >= first + dt.timedelta(days=1)
        out.append((r["source_file"], _naive(r["extraction_timestamp"]), r["resource_type"], r["batch_date"],
                    r["page_number"], len(g), first, last, late))
    return out


def slice_completeness(rows):
    fetches = {}
    for r in rows:
        if r["status"] != "SUCCESS" or r["source_file"] is None:
            continue
        m = _PATH.match(r["source_file"])
        if not m:
            continue
        key = (m.group(1), r["resource_type"], r["batch_date"], _naive(r["extraction_timestamp"]).date())
        ok = _is_object(r["body"])
        doc = parse(r["body"]) if ok else None
        page = fetches.setdefault(key, {}).setdefault(r["page_number"], [0, True])
        page[0] = max(page[0], entry_count(r["body"]) if ok else 0)
        page[1] = page[1] and ok and _next_url(doc) is None
    out = []
    for key, pages in fetches.items():
        mx = max(pages)
        gaps = mx - len(pages)
        complete = 1 in pages and gaps == 0 and pages[mx][1]
        out.append((*key, len(pages), mx, gaps, sum(p[0] for p in pages.values()), complete))
    return out


RULES = ("unknown_type", "bad_status", "success_incomplete", "failed_with_page", "save_before_extraction",
         "bad_page_number", "long_error")


def landing_row_validation(rows):
    out = []
    for r in distinct_rows(rows):
        s = r["status"]
        save, ext = _naive(r["save_timestamp"]), _naive(r["extraction_timestamp"])
        broken = {
            "unknown_type": r["resource_type"] not in TYPES,
            "bad_status": s not in ("SUCCESS", "FAILED"),
            "success_incomplete": s == "SUCCESS" and any(r[c] is None for c in ("body", "api_url_or_params",
                                                                                  "save_timestamp", "source_file")),
            "failed_with_page": s == "FAILED" and (r["body"] is not None or r["save_timestamp"] is not None),
            "save_before_extraction": save is not None and ext is not None and save < ext,
            "bad_page_number": r["page_number"] is not None and r["page_number"] < 1,
            "long_error": r["error_message"] is not None and len(r["error_message"]) > 1000,
        }
        reasons = [n for n in RULES if broken[n]]
        if reasons:
            out.append((r["resource_type"], r["batch_date"], r["page_number"], ext, s, reasons))
    return out


def quarantine_bad_entries(rows):
    out = set()
    for r in distinct_rows([r for r in rows if r["status"] == "SUCCESS"], ("save_timestamp",)):
        head = (r["resource_type"], r["batch_date"], r["page_number"], _naive(r["extraction_timestamp"]),
                r["source_file"])
        if not _is_object(r["body"]):
            out.add((*head, None, "unparseable_page"))
            continue
        entries = parse(r["body"]).get("entry")
        for i, e in enumerate(entries if isinstance(entries, list) else []):
            res = e.get("resource") if isinstance(e, dict) else None
            rid = res.get("id") if isinstance(res, dict) else None
            declared = res.get("resourceType") if isinstance(res, dict) else None
            if rid is None:
                out.add((*head, i, "missing_id"))
            if declared != r["resource_type"]:
                out.add((*head, i, "type_mismatch"))
    return list(out)


def recent_audit(rows):
    def key(r):
        save = _naive(r["save_timestamp"])
        ext = _naive(r["extraction_timestamp"])
        return (save is None, -(save.timestamp()) if save else 0, r["resource_type"], r["batch_date"],
                r["page_number"], -ext.timestamp(), r["source_file"] or "")
    top = sorted(rows, key=key)[:20]
    return [(i + 1, r["resource_type"], r["batch_date"], r["page_number"], _naive(r["extraction_timestamp"]),
             _naive(r["save_timestamp"]), r["status"]) for i, r in enumerate(top)]

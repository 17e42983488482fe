"""Plain-Python models of the record, load and run-request jobs, written from the rules."""

from __future__ import annotations

import bisect
import datetime as dt

from tests.brute import _PATH, _naive, current_history, instant, load, parse

TYPES = ("Patient", "Encounter", "Observation", "Condition")


def dedupe_versions(recs):
    best = {}
    for r in recs:
        k = (r["resource_type"], r["resource_id"], r["record_hash"])
        rank = (r["extraction_timestamp"], r["source_file"] or "", r["page_number"] or 0)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return [(*k, r["fhir_last_updated"], r["extraction_timestamp"], r["api_url_or_params"], r["source_file"],
             r["batch_date"], r["page_number"]) for k, (_, r) in best.items()]


def latest_landed_per_key(recs):
    best = {}
    for r in recs:
        k = (r["resource_type"], r["resource_id"])
        rank = (r["extraction_timestamp"], r["source_time"], r["record_hash"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return [(*k, r["record_hash"], r["fhir_last_updated"], r["extraction_timestamp"]) for k, (_, r) in best.items()]


def incremental_window(recs, start=dt.date(2024, 2, 10), end=dt.date(2024, 2, 16)):
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    out = {}
    for r in recs:
        if lo <= r["source_time"] < hi:
            k = (r["resource_type"], r["resource_id"], r["record_hash"])
            if k not in out or r["source_time"] < out[k]:
                out[k] = r["source_time"]
    return [(*k, st, st.date()) for k, st in out.items()]


def late_version_report(recs, history_rows):
    cur = current_history(history_rows)
    by_key = {}
    for r in recs:
        by_key.setdefault((r["resource_type"], r["resource_id"]), []).append(r)
    out = {}
    for key, rows in by_key.items():
        c = cur.get(key)
        cur_st = instant(c["fhir_last_updated"]) if c else None
        for r in rows:
            seen = [x["source_time"] for x in rows if x["extraction_timestamp"] < r["extraction_timestamp"]]
            if cur_st is not None:
                seen.append(cur_st)
            newest = max(seen) if seen else None
            if newest is not None and newest > r["source_time"]:
                k = (*key, r["record_hash"], r["extraction_timestamp"])
                prev = out.get(k)
                bd = r["batch_date"] if prev is None else min(prev[1], r["batch_date"])
                out[k] = (r["fhir_last_updated"], bd, newest)
    return [(*k, *v) for k, v in out.items()]


def changed_keys(recs, history_rows):
    cur = current_history(history_rows)
    return list({(r["resource_type"], r["resource_id"]) for r in recs
                 if (r["resource_type"], r["resource_id"]) in cur
                 and cur[(r["resource_type"], r["resource_id"])]["record_hash"] is not None
                 and r["record_hash"] != cur[(r["resource_type"], r["resource_id"])]["record_hash"]})


def new_versions(recs, history_rows):
    cur = current_history(history_rows)
    out = set()
    for r in recs:
        c = cur.get((r["resource_type"], r["resource_id"]))
        if c is None or c["record_hash"] != r["record_hash"]:
            out.add((r["resource_type"], r["resource_id"], r["record_hash"]))
    return list(out)


def _clean(history_rows):
    best = {}
    for r in history_rows:
        if r["resource_id"] is None or r["version"] is None:
            continue
        k = (r["resource_type"], r["resource_id"], r["version"])
        rank = (_naive(r["extraction_timestamp"]), r["record_hash"] or "", _naive(r["valid_from"]),
                r["resource_json"] or "")
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return [v[1] for v in best.values()]


def expire_versions(recs, history_rows, as_of=dt.datetime(2024, 4, 1)):
    changed = set(changed_keys(recs, history_rows))
    rows = sorted(_clean(history_rows), key=lambda r: (r["resource_type"], r["resource_id"], r["version"]))
    out = []
    for i, r in enumerate(rows):
        nxt = rows[i + 1] if i + 1 < len(rows) else None
        same = nxt is not None and (nxt["resource_type"], nxt["resource_id"]) == (r["resource_type"], r["resource_id"])
        valid_to = _naive(nxt["valid_from"]) if same else None
        if not same and (r["resource_type"], r["resource_id"]) in changed:
            valid_to = as_of
        out.append((r["resource_type"], r["resource_id"], r["version"], r["record_hash"], valid_to,
                    valid_to is None))
    return out


def merge_metrics(recs, history_rows, as_of=dt.datetime(2024, 4, 1)):
    new = load(history_rows, recs, as_of)
    stored = [dict(r, valid_from=_naive(r["valid_from"])) for r in _clean(history_rows)]
    allv = sorted(stored + new, key=lambda r: (r["resource_type"], r["resource_id"], r["version"]))
    stats = {}
    for i, r in enumerate(allv):
        s = stats.setdefault(r["resource_type"], [0, 0])
        if r["valid_from"] == as_of:
            s[0] += 1
        nxt = allv[i + 1] if i + 1 < len(allv) else None
        if nxt is not None and (nxt["resource_type"], nxt["resource_id"]) == (r["resource_type"], r["resource_id"]) \
                and nxt["valid_from"] == as_of:
            s[1] += 1
    return [(t, a, b) for t, (a, b) in stats.items()]


def _window(run):
    import re
    def day(text):
        t = (text or "").strip()
        if t == "":
            return ""
        if not re.match(r"^\d{4}-\d{2}-\d{2}$", t):
            return None
        try:
            return dt.date.fromisoformat(t)
        except ValueError:
            return None
    end, start = day(run["end_date"]), day(run["start_date"])
    if end is None or start is None:
        return None
    if end == "":
        end = _naive(run["started_at"]).date()
    if start == "":
        start = end - dt.timedelta(days=2)
    return start, end


def _types(run):
    items = [x.strip() for x in (run["resource_type"] or "").split(",")]
    return [t for t in TYPES if t in items]


def extraction_grid(runs):
    out = []
    for run in runs:
        w = _window(run)
        if w is None:
            continue
        start, end = w
        for t in _types(run):
            d = start
            while d <= end:
                out.append((run["run_id"], t, TYPES.index(t) + 1, d))
                d += dt.timedelta(days=1)
    return out


def request_plan(runs, base="https://records.example.test/r4"):
    return [(rid, t, d, f"{base}/{t}?_count=50&_lastUpdated=ge{d}&_lastUpdated=lt{d + dt.timedelta(days=1)}"
             f"&_sort=_lastUpdated", f"/landing/{t}/{d}/page_001.json")
            for rid, t, _, d in extraction_grid(runs)]


def pending_slices(runs, landing_rows):
    ok = [(r["resource_type"], r["batch_date"], _naive(r["extraction_timestamp"]))
          for r in landing_rows if r["status"] == "SUCCESS"]
    started = {r["run_id"]: _naive(r["started_at"]) for r in runs}
    out = []
    for rid, t, _, d in extraction_grid(runs):
        day_end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        done = any(tt == t and bd == d and day_end <= ext < started[rid] for tt, bd, ext in ok)
        if not done:
            out.append((rid, t, d))
    return out


def ingestion_summary(landing_rows, runs):
    from tests.brute_landing import distinct_rows
    sched = sorted((r for r in runs if r["run_kind"] == "schedule"), key=lambda r: (_naive(r["started_at"]), r["run_id"]))
    starts = [_naive(r["started_at"]) for r in sched]
    stats = {}
    for r in distinct_rows(landing_rows, ("save_timestamp",)):
        i = bisect.bisect_right(starts, _naive(r["extraction_timestamp"])) - 1
        if i < 0:
            continue
        s = stats.setdefault(sched[i]["run_id"], {"pages": 0, "types": set(), "days": set(), "failed": 0})
        s["pages"] += r["status"] == "SUCCESS"
        s["failed"] += r["status"] == "FAILED"
        s["types"].add(r["resource_type"])
        s["days"].add(r["batch_date"])
    return [(rid, s["pages"], len(s["types"]), len(s["days"]), s["failed"], s["failed"] > 0)
            for rid, s in stats.items()]


def window_history_load(recs, history_rows, runs, landing_rows):
    run = [r for r in runs if r["run_kind"] == "manual" and (r["resource_type"] or "").strip() == "Observation"
           and (r["start_date"] or "").strip() == "2024-02-14"]
    scope = {(t, d) for _, t, _, d in extraction_grid(run)}
    chosen = [r for r in recs if (r["resource_type"], r["batch_date"]) in scope]
    return [(n["resource_type"], n["resource_id"], n["version"], n["record_hash"], n["fhir_last_updated"])
            for n in load(history_rows, chosen, dt.datetime(2024, 4, 1))]


def refetch_overlap(landing_rows):
    from tests.brute import landed_records, parse
    from tests.brute_landing import distinct_rows
    pages = distinct_rows(landing_rows, ("save_timestamp",))
    recs = landed_records(pages)
    stats = {}
    for r in pages:
        if r["status"] == "SUCCESS" and parse(r["body"]) is not None:
            m = _PATH.match(r["source_file"] or "")
            stats.setdefault((r["resource_type"], r["batch_date"]), [set(), 0, set()])[0].add(
                (m.group(1) if m else None, r["extraction_timestamp"].date()))
    for r in recs:
        k = (r["resource_type"], r["batch_date"])
        s = stats.setdefault(k, [set(), 0, set()])
        m = _PATH.match(r["source_file"] or "")
        s[0].add((m.group(1) if m else None, r["extraction_timestamp"].date()))
        s[1] += 1
        s[2].add((r["resource_id"], r["record_hash"]))
    return [(*k, len(f), n, len(d), n / len(d) if d else None) for k, (f, n, d) in stats.items()]


PATIENT_PATHS = (("family_name", ("name", 0, "family")), ("given_name", ("name", 0, "given", 0)),
                 ("gender", ("gender",)), ("birth_date", ("birthDate",)), ("active", ("active",)))


def _at(doc, path):
    from tests.brute import canonical
    v = doc
    for step in path:
        if isinstance(step, int):
            if not isinstance(v, list) or step >= len(v):
                return None
        elif not isinstance(v, dict) or step not in v:
            return None
        v = v[step]
    if v is None:
        return None
    return v if isinstance(v, str) else canonical(v)


def patient_attribute_changes(history_rows):
    rows = {}
    for r in history_rows:
        if r["resource_type"] != "Patient" or r["resource_id"] is None or r["resource_json"] is None \
                or r["version"] is None:
            continue
        k = (r["resource_id"], r["version"])
        rank = (_naive(r["extraction_timestamp"]), r["record_hash"] or "", _naive(r["valid_from"]), r["resource_json"])
        if k not in rows or rank > rows[k][0]:
            rows[k] = (rank, r)
    out = []
    for (rid, v), (_, r) in rows.items():
        prev = rows.get((rid, v - 1))
        if v <= 1 or prev is None:
            continue
        a, b = parse(prev[1]["resource_json"]), parse(r["resource_json"])
        changed = [n for n, p in PATIENT_PATHS if _at(a, p) != _at(b, p)]
        strip = lambda d: {k: x for k, x in d.items() if k != "meta"}
        out.append((rid, v, changed, strip(a) == strip(b)))
    return out


def assign_pages(history_rows, size=50):
    cur = current_history(history_rows)
    slices = {}
    for (t, rid), r in cur.items():
        st = instant(r["fhir_last_updated"]) or _naive(r["extraction_timestamp"])
        slices.setdefault((t, st.date()), []).append((st, rid))
    out = []
    for (t, d), items in slices.items():
        items.sort()
        for p in range(0, len(items), size):
            chunk = items[p:p + size]
            out.append((t, d, p // size + 1, len(chunk), [rid for _, rid in chunk]))
    return out


def exact_subjects(recs):
    out = {}
    for r in recs:
        ref = (parse(r["resource_json"]).get("subject") or {}).get("reference") \
            if isinstance(parse(r["resource_json"]).get("subject"), dict) else None
        s = out.setdefault((r["resource_type"], r["batch_date"]), [set(), 0])
        s[1] += 1
        if isinstance(ref, str):
            s[0].add(ref)
    return {k: len(v[0]) for k, v in out.items()}


def subject_counts(recs):
    out = {}
    for r in recs:
        doc = parse(r["resource_json"])
        sub = doc.get("subject") if isinstance(doc, dict) else None
        ref = sub.get("reference") if isinstance(sub, dict) else None
        if isinstance(ref, str):
            out[ref] = out.get(ref, 0) + 1
    return out


def _field(doc, dotted):
    steps = []
    for part in dotted.split("."):
        if "[" in part:
            name, idx = part[:-1].split("[")
            steps += [name, int(idx)]
        else:
            steps.append(part)
    return _at(doc, steps)


def patient_summary_after_load(history_rows, recs, as_of=dt.datetime(2024, 4, 1)):
    new = load(history_rows, recs, as_of)
    rows = [r for r in history_rows if r["resource_json"] is not None] + [
        dict(n, _source_file=None, api_url_or_params=None) for n in new]
    cur = current_history(rows)
    counts = {}
    for (t, rid), r in cur.items():
        if t in ("Encounter", "Observation", "Condition"):
            ref = _field(parse(r["resource_json"]), "subject.reference")
            if ref is not None:
                counts[(ref, t)] = counts.get((ref, t), 0) + 1
    out = []
    for (t, rid), r in cur.items():
        if t != "Patient":
            continue
        doc = parse(r["resource_json"])
        ref = "Patient/" + rid
        out.append((rid, _field(doc, "name[0].family"), _field(doc, "name[0].given[0]"), _field(doc, "gender"),
                    _field(doc, "birthDate"), _field(doc, "active"), counts.get((ref, "Encounter"), 0),
                    counts.get((ref, "Observation"), 0), counts.get((ref, "Condition"), 0)))
    return out


_NUM_KINDS = (int, float)


def quality_report(landing_rows, history_rows):
    import decimal
    from tests.brute import _is_object
    from tests.brute_landing import distinct_rows
    counts = {}

    def add(rule, t, n=1):
        counts[(rule, t)] = counts.get((rule, t), 0) + n

    for r in distinct_rows([r for r in landing_rows if r["status"] == "SUCCESS"]):
        if not _is_object(r["body"]):
            add("unparseable_page", r["resource_type"])
            continue
        entries = parse(r["body"]).get("entry")
        for e in entries if isinstance(entries, list) else []:
            res = e.get("resource") if isinstance(e, dict) else None
            if not isinstance(res, dict) or res.get("id") is None:
                add("missing_id", r["resource_type"])
            declared = res.get("resourceType") if isinstance(res, dict) else None
            if declared != r["resource_type"]:
                add("type_mismatch", r["resource_type"])
    seen = {}
    for r in history_rows:
        if r["resource_id"] is None or r["version"] is None:
            continue
        k = (r["resource_type"], r["resource_id"], r["version"])
        seen.setdefault(k, set()).add(tuple(sorted((c, str(v)) for c, v in r.items())))
    dups = {(t, i) for (t, i, v), rows in seen.items() if len(rows) > 1}
    for t, _ in dups:
        add("duplicate_id", t)
    cur = current_history([r for r in history_rows if r["resource_json"] is not None])
    checks = {"Patient": [("birthDate", "date"), ("active", "boolean")],
              "Observation": [("valueQuantity.value", "number"), ("effectiveDateTime", "instant")],
              "Encounter": [("period.start", "instant"), ("period.end", "instant")],
              "Condition": [("onsetDateTime", "instant"), ("recordedDate", "date")]}
    patients = {"Patient/" + i for (t, i) in cur if t == "Patient"}

    def raw(doc, dotted):
        v = doc
        for step in dotted.split("."):
            if not isinstance(v, dict) or step not in v:
                return None
            v = v[step]
        return v

    def bad(v, kind):
        if v is None:
            return False
        if kind == "boolean":
            return not isinstance(v, bool)
        if kind == "number":
            return isinstance(v, bool) or not isinstance(v, (int, decimal.Decimal))
        if not isinstance(v, str):
            return True
        if kind == "date":
            import re
            if not re.match(r"^\d{4}(-\d{2}(-\d{2})?)?$", v):
                return True
            try:
                dt.date.fromisoformat(v + ("-01-01" if len(v) == 4 else "-01" if len(v) == 7 else ""))
                return False
            except ValueError:
                return True
        return instant(v) is None

    for (t, i), r in cur.items():
        doc = parse(r["resource_json"])
        if any(bad(raw(doc, path), kind) for path, kind in checks.get(t, [])):
            add("failed_cast", t)
        if t != "Patient":
            sub = doc.get("subject") if isinstance(doc, dict) else None
            ref = sub.get("reference") if isinstance(sub, dict) else None
            if ref is not None and (not isinstance(ref, str) or ref not in patients):
                add("orphan_reference", t)
    out = []
    for rule in ("unparseable_page", "missing_id", "type_mismatch", "duplicate_id", "failed_cast", "orphan_reference"):
        for t in TYPES:
            if rule == "orphan_reference" and t == "Patient":
                continue
            out.append((rule, t, counts.get((rule, t), 0)))
    return out


OBS_PATHS = (("status", "status"), ("code_text", "code.text"), ("patient_ref", "subject.reference"),
             ("encounter_ref", "encounter.reference"), ("value_quantity", "valueQuantity.value"),
             ("value_unit", "valueQuantity.unit"), ("effective_datetime", "effectiveDateTime"))


def current_observations(history_rows, recs):
    cur = current_history([r for r in history_rows if r["resource_json"] is not None])
    best = {}
    for (t, rid), r in cur.items():
        if t == "Observation":
            st = instant(r["fhir_last_updated"]) or _naive(r["extraction_timestamp"])
            best[rid] = ((st, _naive(r["extraction_timestamp"]), r["record_hash"]), r["resource_json"])
    for r in recs:
        if r["resource_type"] != "Observation":
            continue
        k = (r["source_time"], r["extraction_timestamp"], r["record_hash"])
        if r["resource_id"] not in best or k > best[r["resource_id"]][0]:
            best[r["resource_id"]] = (k, r["resource_json"])
    out = []
    for rid, (k, text) in best.items():
        doc = parse(text)
        out.append((rid, *[_field(doc, p) for _, p in OBS_PATHS], k[2]))
    return out


def first_extractions(recs):
    out = {}
    for r in recs:
        k = (r["resource_type"], r["resource_id"], r["record_hash"])
        if k not in out or r["extraction_timestamp"] < out[k][0]:
            out[k] = (r["extraction_timestamp"], r["fhir_last_updated"])
    return [(*k, *v) for k, v in out.items()]


def record_freshness(recs):
    out = {}
    for r in recs:
        lag = (r["extraction_timestamp"] - r["source_time"]).total_seconds()
        s = out.setdefault((r["resource_type"], r["batch_date"]), [])
        s.append(lag)
    return [(*k, len(v), min(v), sum(v) / len(v), max(v)) for k, v in out.items()]


def version_audit(history_rows):
    rows = {}
    for r in history_rows:
        if r["resource_id"] is None or r["version"] is None:
            continue
        ident = tuple(sorted((c, str(v)) for c, v in r.items()))
        rows.setdefault((r["resource_type"], r["resource_id"]), {}).setdefault(r["version"], {})[ident] = r
    out = []
    for key, versions in rows.items():
        nums = sorted(versions)
        conflicting = sum(len(v) > 1 for v in versions.values())
        out_of_order = 0
        for a, b in zip(nums, nums[1:]):
            last_a = max(_naive(r["valid_from"]) for r in versions[a].values())
            first_b = min(_naive(r["valid_from"]) for r in versions[b].values())
            out_of_order += first_b < last_a
        missing = nums[-1] - len(nums)
        if nums[0] != 1 or missing > 0 or conflicting > 0 or out_of_order > 0:
            out.append((*key, len(nums), nums[0], nums[-1], missing, conflicting, out_of_order))
    return out


def unknown_type_requests(runs):
    out = []
    for r in runs:
        items = [x.strip() for x in (r["resource_type"] or "").split(",")]
        rejected = [x for x in items if x != "" and x not in TYPES]
        if rejected:
            out.append((r["run_id"], r["resource_type"], rejected))
    return out


def search_mode_mix(landing_rows):
    out = {}
    for r in landing_rows:
        if r["status"] != "SUCCESS":
            continue
        doc = parse(r["body"])
        entries = doc.get("entry") if isinstance(doc, dict) else None
        for e in entries if isinstance(entries, list) else []:
            res = e.get("resource") if isinstance(e, dict) else None
            search = e.get("search") if isinstance(e, dict) else None
            k = (r["resource_type"], res.get("resourceType") if isinstance(res, dict) else None,
                 search.get("mode") if isinstance(search, dict) else None)
            out[k] = out.get(k, 0) + 1
    return [(*k, n) for k, n in out.items()]


def orphan_references(history_rows):
    import re
    cur = current_history([r for r in history_rows if r["resource_json"] is not None])
    patients = {"Patient/" + i for (t, i) in cur if t == "Patient"}
    out = []
    for (t, i), r in cur.items():
        if t not in ("Encounter", "Observation", "Condition"):
            continue
        ref = _field(parse(r["resource_json"]), "subject.reference")
        if ref is None or ref in patients:
            continue
        form = ("relative" if re.match(r"^Patient/[^/]+$", ref) else "versioned"
                if re.match(r"^Patient/[^/]+/_history/[^/]+$", ref) else "absolute"
                if re.match(r"^https?://", ref) else "other")
        out.append((t, i, ref, form))
    return out

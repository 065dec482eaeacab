"""A brute-force, single-process statement of what each query returns.

Tests compare the Spark operators with these plain-Python functions over small
landing tables. Nothing here is fast or distributed; it is written to be obviously
right: one loop per rule, Python's own JSON decoder, exact decimals.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
AS_OF = dt.date(2026, 6, 17)


class Invalid(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Invalid("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise Invalid(name)


def loads(text):
    """Exactly one JSON value, or Invalid."""
    try:
        return json.loads(text.strip(WS), object_pairs_hook=_no_duplicates, parse_constant=_no_constants)
    except (ValueError, RecursionError) as e:
        raise Invalid(str(e)) from e


def valid(text):
    try:
        loads(text)
        return True
    except Invalid:
        return False


def blank(text):
    return text.strip(WS) == ""


def canonical_hash(value):
    return hashlib.sha256(json.dumps(value, sort_keys=True, separators=(",", ":")).encode()).hexdigest()


# Documents -------------------------------------------------------------------------


def ndjson_documents(lines):
    out = []
    for r in lines:
        if r["source_file"].lower().endswith(".ndjson") and not blank(r["line_text"]):
            out.append((r["source_file"], r["line_number"], r["line_text"], valid(r["line_text"])))
    return out


def _split_lines(text):
    return text.replace("\r\n", "\n").replace("\r", "\n").split("\n")


def _json_docs(files):
    out = []
    for r in files:
        name, text = r["source_file"], r["file_text"]
        if not name.lower().endswith(".json") or blank(text):
            continue
        if valid(text):
            out.append((name, 1, text, True, "json"))
            continue
        lines = _split_lines(text)
        first = next((x for x in lines if not blank(x)), None)
        if first is not None and valid(first):
            for i, x in enumerate(lines, 1):
                if not blank(x):
                    out.append((name, i, x, valid(x), "json-line"))
        else:
            out.append((name, 1, text, False, "json"))
    return out


def json_documents(files):
    return [d[:4] for d in _json_docs(files)]


def documents(lines, files):
    """(source_file, position, doc_text, is_valid, kind) for both shapes."""
    return [(f, p, t, v, "ndjson") for f, p, t, v in ndjson_documents(lines)] + _json_docs(files)


def unbundle(docs):
    """(source_file, position, entry_index, resource, doc_text) for valid documents."""
    out = []
    for f, p, t, v, kind in docs:
        if not v:
            continue
        doc = loads(t)
        if isinstance(doc, dict) and doc.get("resourceType") == "Bundle" and isinstance(doc.get("entry"), list):
            for i, e in enumerate(doc["entry"]):
                res = e.get("resource") if isinstance(e, dict) else None
                if isinstance(res, dict) and res:
                    out.append((f, p, i, res, None, kind))
        else:
            out.append((f, p, None, doc, t, kind))
    return out


def text_of(value):
    """A value rendered as text the way a Variant cast to string renders it."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def rtype(res):
    t = res.get("resourceType") if isinstance(res, dict) else None
    return t if isinstance(t, str) else None


def bronze(resources):
    """(source_file, resource_type, resource_id, resource, raw_hash, order)."""
    out = []
    for f, p, i, res, _t, _k in resources:
        t = rtype(res)
        if t is not None:
            out.append((f, t, text_of(res.get("id")), res, canonical_hash(res), (f, p, -1 if i is None else i)))
    return out


def rejected(docs, resources):
    out = []
    for f, p, t, v, kind in docs:
        if not v:
            out.append((f, t, kind != "json", p))
    for f, p, i, res, t, kind in resources:
        if rtype(res) is None:
            out.append((f, t if i is None else json.dumps(res), None, p))
    return out


# Silver ----------------------------------------------------------------------------


def get(node, *path):
    for part in path:
        if isinstance(part, int):
            if not isinstance(node, list) or len(node) <= part:
                return None
            node = node[part]
        else:
            if not isinstance(node, dict):
                return None
            node = node.get(part)
    return node


def ref(value):
    if isinstance(value, dict):
        value = value.get("reference")
    if not isinstance(value, str):
        return None
    return value.split("/")[-1]


def concept(res, field):
    node = res.get(field)
    if isinstance(node, list):
        node = node[0] if node else None
    coding = get(node, "coding")
    if isinstance(coding, list) and coding:
        first = coding[0]
        return {k: text_of(get(first, k)) for k in ("code", "system", "display")}, text_of(get(node, "text"))
    return {"code": None, "system": None, "display": text_of(get(node, "text"))}, text_of(get(node, "text"))


def nz(value):
    return None if value == "" else value


def first_present(*values):
    for v in values[:-1]:
        if v not in (None, ""):
            return v
    return values[-1]


def number(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        import re

        if re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", value):
            return float(value)
    return None


def silver(bronze_rows):
    tables = defaultdict(list)
    for f, t, rid, r, _h, order in bronze_rows:

        def s(*path, r=r):
            return text_of(get(r, *path))

        if t == "Patient":
            mrn = None
            identifiers = r.get("identifier") if isinstance(r.get("identifier"), list) else []
            for ident in identifiers:
                if get(ident, "type", "text") in ("MRN", "Medical record number"):
                    mrn = text_of(get(ident, "value"))
                    break
            dec = get(r, "deceasedBoolean")
            tables["silver_patient"].append(
                (
                    (rid, mrn, s("name", 0, "given", 0), s("name", 0, "family"), s("gender"), s("birthDate"),
                     dec if isinstance(dec, bool) else False, s("address", 0, "city"), s("address", 0, "state"),
                     s("address", 0, "postalCode")),
                    order,
                )
            )
        elif t == "Encounter":
            c, _ = concept(r, "type")
            tables["silver_encounter"].append(
                ((rid, ref(r.get("subject")), s("status"), s("class", "code"), c["code"], c["display"],
                  s("period", "start"), s("period", "end"), ref(r.get("serviceProvider"))), order)
            )
        elif t == "Condition":
            c, _ = concept(r, "code")
            st, st_text = concept(r, "clinicalStatus")
            first = get(r, "clinicalStatus", "coding", 0)
            tables["silver_condition"].append(
                ((rid, ref(r.get("subject")), ref(r.get("encounter")),
                  first_present(st["display"], text_of(get(first, "code")), text_of(get(r, "clinicalStatus", "text"))),
                  c["code"], c["system"], c["display"], s("onsetDateTime"), s("recordedDate")), order)
            )
        elif t == "Observation":
            c, _ = concept(r, "code")
            tables["silver_observation"].append(
                ((rid, ref(r.get("subject")), ref(r.get("encounter")), s("status"), c["code"], c["system"],
                  c["display"], s("effectiveDateTime"), number(get(r, "valueQuantity", "value")),
                  first_present(s("valueQuantity", "unit"), s("valueQuantity", "code"))), order)
            )
        elif t == "MedicationRequest":
            c, _ = concept(r, "medicationCodeableConcept")
            tables["silver_medication"].append(
                ((rid, ref(r.get("subject")), ref(r.get("encounter")), s("status"), s("intent"), s("authoredOn"),
                  c["code"], c["system"], first_present(c["display"], s("medicationCodeableConcept", "text"))), order)
            )
        elif t == "Claim":
            c, _ = concept(r, "type")
            tables["silver_claim"].append(
                ((rid, ref(r.get("patient")), s("status"), c["code"], c["display"], s("created"),
                  ref(r.get("provider")), number(get(r, "total", "value")), s("total", "currency")), order)
            )
        elif t == "Procedure":
            c, _ = concept(r, "code")
            tables["silver_procedure"].append(
                ((rid, ref(r.get("subject")), ref(r.get("encounter")), s("status"), c["code"], c["system"],
                  c["display"], s("performedDateTime")), order)
            )
        elif t in ("Organization", "Practitioner"):
            if t == "Practitioner":
                given = get(r, "name", 0, "given")
                parts = [*(given if isinstance(given, list) else []), get(r, "name", 0, "family")]
                name = " ".join(p for p in parts if p)
                row = (rid, t, name, None, None)
            else:
                row = (rid, t, s("name"), s("address", 0, "city"), s("address", 0, "state"))
            tables["silver_provider"].append((row, order))
    return tables


# Gold ------------------------------------------------------------------------------


def calendar_date(text):
    if not isinstance(text, str) or len(text) < 10:
        return None
    head = text[:10]
    import re

    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head) or head[:4] == "0000":
        return None
    try:
        return dt.date(int(head[:4]), int(head[5:7]), int(head[8:10]))
    except ValueError:
        return None


def age_group(birth, as_of=AS_OF):
    d = calendar_date(birth)
    if d is None:
        return "unknown"
    years = as_of.year - d.year
    for upper, label in [(18, "0-17"), (35, "18-34"), (50, "35-49"), (65, "50-64")]:
        if years < upper:
            return label
    return "65+"


def latest(patients):
    best = {}
    for row, order in patients:
        if row[0]:
            if row[0] not in best or order >= best[row[0]][1]:
                best[row[0]] = (row, order)
    return {k: v[0] for k, v in best.items()}


def linked(conditions):
    best = {}
    for row, order in conditions:
        if row[1]:
            if row[1] not in best or order >= best[row[1]][1]:
                best[row[1]] = (row, order)
    return {k: (v[0][6] or "unmapped condition") for k, v in best.items()}


def money(values):
    total = sum((Decimal(repr(v)) for v in values), Decimal(0))
    return total.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def mean_cents(total, n):
    cents = int(total * 100)
    return float((Decimal(cents) / n).quantize(Decimal(1), rounding=ROUND_HALF_UP)) / 100


def claim_cost(groups):
    out = []
    for display, amounts in groups.items():
        total = money(amounts)
        out.append((display, len(amounts), float(total), mean_cents(total, len(amounts))))
    return out


def gold(tables):
    pats = latest(tables["silver_patient"])
    conds = [r for r, _ in tables["silver_condition"]]
    encs = [r for r, _ in tables["silver_encounter"]]
    meds = [r for r, _ in tables["silver_medication"]]
    claims = [r for r, _ in tables["silver_claim"]]
    link = linked(tables["silver_condition"])
    out = {}
    out["latest_patient_record"] = list(pats.values())
    out["patient_linked_condition"] = list(link.items())
    out["gold_patient_summary"] = [
        (pid, age_group(p[5]), p[4], sum(c[1] == pid for c in conds), sum(e[1] == pid for e in encs),
         sum(m[1] == pid for m in meds),
         float(money([c[7] for c in claims if c[1] == pid and c[7] is not None and c[7] >= 0])))
        for pid, p in pats.items()
    ]
    prev = Counter((c[6] or "unknown", age_group(pats[c[1]][5]) if c[1] in pats else "unknown") for c in conds)
    out["gold_condition_prevalence"] = [(d, a, n) for (d, a), n in prev.items()]
    by_pat = defaultdict(set)
    for c in conds:
        if c[1] in pats:
            by_pat[(c[6], age_group(pats[c[1]][5]))].add(c[1])
    out["gold_condition_prevalence_by_patients"] = [(d, a, len(s)) for (d, a), s in by_pat.items()]
    months = Counter((e[6] or "unknown")[:7] for e in encs)
    out["gold_encounter_utilization"] = list(months.items())
    groups = defaultdict(list)
    for c in claims:
        if c[7] is not None and c[7] >= 0:
            groups[link.get(c[1], "no linked condition")].append(c[7])
    out["gold_claim_cost_summary"] = claim_cost(groups)
    groups = defaultdict(list)
    for c in claims:
        if c[7] is not None and c[7] >= 0:
            mine = [x for x in conds if c[1] and x[1] == c[1]]
            if not mine:
                groups["no linked condition"].append(c[7])
            for x in mine:
                groups[x[6] or "unmapped condition"].append(c[7])
    out["gold_claim_cost_all_conditions"] = claim_cost(groups)
    usage = Counter((m[8] or "unknown medication", link.get(m[1], "no linked condition")) for m in meds)
    out["gold_medication_usage"] = [(a, b, n) for (a, b), n in usage.items()]
    usage = Counter()
    for m in meds:
        mine = [x for x in conds if m[1] and x[1] == m[1]]
        if not mine:
            usage[(m[8] or "unknown medication", "no linked condition")] += 1
        for x in mine:
            usage[(m[8] or "unknown medication", x[6] or "unmapped condition")] += 1
    out["gold_medication_usage_all_conditions"] = [(a, b, n) for (a, b), n in usage.items()]
    names = defaultdict(set)
    for c in conds:
        if c[1]:
            names[c[1]].add((c[6] or "").lower())

    def hit(n):
        return "diabetes" in n or "hypertens" in n

    cohort, matching = [], []
    for pid, p in pats.items():
        ns = names.get(pid, set())
        if any(hit(n) for n in ns):
            cohort.append((pid, age_group(p[5]), p[4], ", ".join(sorted(ns))))
            matching.append((pid, age_group(p[5]), p[4], ", ".join(sorted(n for n in ns if hit(n)))))
    out["gold_population_health_cohort"] = cohort
    out["cohort_matching_reasons"] = matching
    return out


# Quality and OMOP ------------------------------------------------------------------


def quality(bronze_rows, tables, as_of=AS_OF):
    pats = [r for r, _ in tables["silver_patient"]]
    known_pat = {r[0] for r in pats if r[0]}
    known_enc = {r[0] for r, _ in tables["silver_encounter"] if r[0]}
    out = {}
    out["patient_id_not_null"] = [r for r in pats if not r[0]]
    out["patient_birth_date_valid"] = [
        r for r in pats if r[5] and (calendar_date(r[5]) is None or calendar_date(r[5]) > as_of)
    ]
    out["encounter_has_patient"] = [r for r, _ in tables["silver_encounter"] if r[1] not in known_pat]
    out["condition_has_patient"] = [r for r, _ in tables["silver_condition"] if r[1] not in known_pat]
    out["observation_has_code"] = [r for r, _ in tables["silver_observation"] if not r[4]]
    out["claim_amount_non_negative"] = [r for r, _ in tables["silver_claim"] if r[7] is not None and r[7] < 0]
    keys = Counter((t, i) for _f, t, i, *_ in bronze_rows if i)
    out["duplicate_resource_check"] = [(t, i, n) for (t, i), n in keys.items() if n > 1]
    ri = []
    for name in ("silver_condition", "silver_observation", "silver_medication", "silver_procedure"):
        for r, _ in tables[name]:
            if r[2] and r[2] not in known_enc:
                ri.append((name, r[0], r[1], r[2]))
    out["referential_integrity_check"] = ri
    return out


def stable_key(value):
    if not value:
        return None
    return int(hashlib.sha256(value.encode()).hexdigest()[:12], 16) % 2147483647


def observation_value_summary(tables):
    groups = defaultdict(list)
    for r, _ in tables["silver_observation"]:
        groups[(r[5], r[4], r[9])].append(r[8])
    out = []
    for (system, code, unit), values in groups.items():
        nums = [v for v in values if v is not None]
        mean = None
        if nums:
            total = sum((Decimal(repr(v)) for v in nums), Decimal(0))
            mean = float((total / len(nums)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
        out.append((system, code, unit, len(values), len(nums), min(nums) if nums else None, max(nums) if nums else None, mean))
    return out


def _instant(text):
    import re

    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})"
    if not isinstance(text, str) or not re.fullmatch(pattern, text):
        return None
    moment = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def encounter_length_of_stay(tables):
    groups = defaultdict(list)
    for r, _ in tables["silver_encounter"]:
        start, end = _instant(r[6]), _instant(r[7])
        groups[r[3]].append(None if start is None or end is None else end - start)
    out = []
    q = Decimal("0.0001")
    hour = Decimal(3_600_000_000)
    for cls, stays in groups.items():
        timed = [s for s in stays if s is not None]
        def h(x):
            return float((Decimal(x) / hour).quantize(q, rounding=ROUND_HALF_UP))
        mean = float((Decimal(sum(timed)) / (len(timed) * hour)).quantize(q, rounding=ROUND_HALF_UP)) if timed else None
        out.append((cls, len(stays), len(timed), h(min(timed)) if timed else None, h(max(timed)) if timed else None, mean))
    return out

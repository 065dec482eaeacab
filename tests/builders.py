"""Small landing inputs built in tests. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from clinicflow.sources.landing import Landing

LANDED = dt.datetime(2026, 6, 1, 12, 0, 0)


def landing(spark: SparkSession, ndjson: dict[str, list[str]] | None = None, files: dict[str, str] | None = None) -> Landing:
    """Landing frames from ``{path: [line, ...]}`` and ``{path: whole text}``."""
    line_rows = [(path, i, text, LANDED) for path, lines in (ndjson or {}).items() for i, text in enumerate(lines, 1)]
    file_rows = [(path, text, LANDED) for path, text in (files or {}).items()]
    return Landing(
        lines=spark.createDataFrame(
            line_rows, "source_file string, line_number int, line_text string, landed_at timestamp"
        ),
        files=spark.createDataFrame(file_rows, "source_file string, file_text string, landed_at timestamp"),
    )


def doc(**fields) -> str:
    return json.dumps(fields)


def patient(pid, birth="1980-03-14", gender="female", **extra):
    fields = {"resourceType": "Patient", "id": pid, "gender": gender, "birthDate": birth}
    fields.update(extra)
    return {k: v for k, v in fields.items() if v is not None}


def condition(cid, pid, display, enc=None):
    res = {
        "resourceType": "Condition",
        "id": cid,
        "subject": {"reference": f"Patient/{pid}"},
        "code": {"coding": [{"system": "urn:dx", "code": display[:4], "display": display}]},
    }
    if enc:
        res["encounter"] = {"reference": f"Encounter/{enc}"}
    return res


def encounter(eid, pid, start="2026-03-01T10:00:00Z"):
    return {"resourceType": "Encounter", "id": eid, "subject": {"reference": f"Patient/{pid}"}, "period": {"start": start}}


def medication(mid, pid, display="Metformin"):
    return {
        "resourceType": "MedicationRequest",
        "id": mid,
        "subject": {"reference": f"Patient/{pid}"},
        "medicationCodeableConcept": {"coding": [{"code": "m1", "display": display}]},
    }


def claim(cid, pid, value):
    return {"resourceType": "Claim", "id": cid, "patient": {"reference": f"Patient/{pid}"}, "total": {"value": value}}


def bundle(*resources) -> str:
    return json.dumps({"resourceType": "Bundle", "type": "collection", "entry": [{"resource": r} for r in resources]})


def lines(*resources) -> list[str]:
    return [json.dumps(r) for r in resources]

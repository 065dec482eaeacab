"""Concept mapping, unmapped codes and the unknown-field report against brute force."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from clinicflow.operators.drift import COMMON_FIELDS, KNOWN_FIELDS
from clinicflow.plans import queries as Q
from tests import model as M
from tests.helpers import assert_same_bag

AS_OF = dt.date(2026, 6, 17)


@pytest.fixture(scope="module")
def world(dataset):
    folder, lines, files = dataset
    bronze = M.bronze(M.unbundle(M.documents(lines, files)))
    vocab = pq.read_table(os.path.join(folder, "concept_vocabulary.parquet")).to_pylist()
    valid = [
        v
        for v in vocab
        if v["valid_start_date"] <= AS_OF <= v["valid_end_date"] and v["invalid_reason"] is None
    ]
    return folder, bronze, M.silver(bronze), valid


def test_condition_concept_mapping(spark, world):
    folder, _, silver, valid = world
    best = {}
    for v in valid:
        key = (v["code_system"], v["concept_code"])
        if key[0] is None or key[1] is None:
            continue
        if key not in best or v["concept_id"] < best[key]["concept_id"]:
            best[key] = v
    want = []
    for r, _ in silver["silver_condition"]:
        hit = best.get((r[5], r[4])) if r[5] is not None and r[4] is not None else None
        want.append((r[0], r[1], r[5], r[4], hit["concept_id"] if hit else None, hit["maps_to_concept_id"] if hit else None))
    assert_same_bag(Q.condition_concept_mapping(spark, folder).collect(), want)


def test_unmapped_source_codes(spark, world):
    folder, _, silver, valid = world
    mapped = {(v["code_system"], v["concept_code"]) for v in valid if v["maps_to_concept_id"] is not None}
    columns = {"silver_condition": (5, 4), "silver_observation": (5, 4), "silver_medication": (7, 6), "silver_procedure": (5, 4)}
    counts = Counter()
    for table, (si, ci) in columns.items():
        for r, _ in silver[table]:
            system, code = r[si], r[ci]
            if code and (system is None or (system, code) not in mapped):
                counts[(table, system, code)] += 1
    want = [(t, s, c, n) for (t, s, c), n in counts.items()]
    assert_same_bag(Q.unmapped_source_codes(spark, folder).collect(), want)


def test_unknown_field_report(spark, world):
    folder, bronze, _, _ = world
    counts = Counter()
    for _f, t, _i, res, _h, _o in bronze:
        if t in KNOWN_FIELDS:
            for key in res:
                if key not in COMMON_FIELDS + KNOWN_FIELDS[t]:
                    counts[(t, key)] += 1
    assert_same_bag(Q.unknown_field_report(spark, folder).collect(), [(t, k, n) for (t, k), n in counts.items()])


def test_key_collisions_none_expected_here(spark, world):
    folder, _, silver, _ = world
    keys = {}
    for table, idx in [("silver_patient", 0), ("silver_condition", 0)]:
        for r, _ in silver[table]:
            if r[idx]:
                keys.setdefault((table, M.stable_key(r[idx])), set()).add(r[idx])
    colliding = [k for k, ids in keys.items() if len(ids) > 1]
    got = Q.omop_key_collisions(spark, folder).collect()
    assert all(len(r.source_ids) == r.source_id_count >= 2 for r in got)
    assert len([r for r in got if r.omop_table in ("omop_person", "omop_condition_occurrence")]) == len(colliding)
    json.dumps([tuple(r) for r in got])

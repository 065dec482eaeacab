"""Large Bundles are cut into entries and load as if they had been parsed whole."""

from __future__ import annotations

import json

import pytest

from clinicflow.operators.bronze import landing_outcome, unbundle
from clinicflow.config import RunConfig
from clinicflow.sources import bundles
from clinicflow.sources.documents import json_documents, parsed_documents
from clinicflow.sources.landing import Landing, read_landing_directory, read_landing_tables
from tests.helpers import assert_same_bag

FILES = "source_file string, file_text string, landed_at timestamp"
LINES = "source_file string, line_number int, line_text string, landed_at timestamp"


def loaded(landing: Landing):
    rows = landing_outcome(parsed_documents(landing), RunConfig())
    return rows.select("source_order", "resource_type", "resource_id", "raw_resource_json", "raw_hash", "error_message").collect()


def test_every_file_loads_the_same_cut_or_whole(spark, dataset, monkeypatch):
    folder = dataset[0]
    whole = loaded(read_landing_tables(spark, folder))
    documents = json_documents(read_landing_tables(spark, folder).files).collect()
    monkeypatch.setattr(bundles, "LARGE_FILE", 1)
    landing = read_landing_tables(spark, folder)
    assert landing.cut_files.where("first_entry IS NOT NULL").count() > 100
    assert_same_bag(loaded(landing), whole)
    assert_same_bag(json_documents(landing.files).collect(), documents)


def patient(i: int, **more) -> str:
    return json.dumps({"fullUrl": f"u{i}", "resource": {"resourceType": "Patient", "id": f"p{i}", **more}})


# Made up for this test: Bundles whose text misleads a search for brackets.
TRICKY = {
    "strings": '{"note":"\\"entry\\":[{","resourceType":"Bundle","entry":[%s,%s]}' % (patient(1, text='}]}"\\'), patient(2, text="\\\\")),
    "nested": '{"entry":[{"resource":{"resourceType":"List","id":"l","entry":[{"item":{}},{"item":{}}]}},%s],"resourceType":"Bundle"}' % patient(3),
    "around": ' {"link":[{"a":{}},{"b":[{}]}],"resourceType":"Bundle" , "entry" : [\n %s ,\n %s ]\n,"meta":{"x":{"entry":[{}]}},"tail":[{}] }\n ' % (patient(4), patient(5)),
    "gaps": '{"resourceType":"Bundle","entry":[{"fullUrl":"none"},%s,{},{"resource":{}},%s]}' % (patient(6), patient(7)),
    "other": '{"resourceType":"Basket","entry":[%s]}' % patient(8),
    "empty": '{"resourceType":"Bundle","entry":[]}',
    "scalars": '{"resourceType":"Bundle","entry":[1,%s,null,%s,"}"]}' % (patient(9), patient(10)),
    "lines": f'{patient(11)}\n{patient(12)}\n',
    "cut off": '{"resourceType":"Bundle","entry":[%s,%s' % (patient(13), patient(14)),
    "no end": '{"resourceType":"Bundle","entry":[%s,%s]' % (patient(13), patient(14)),
    "bad entry": '{"resourceType":"Bundle","entry":[%s,{"a":1,"a":2}]}' % patient(15),
    "two commas": '{"resourceType":"Bundle","entry":[%s,,%s]}' % (patient(16), patient(17)),
    "two arrays": '{"resourceType":"Bundle","entry":[%s],"entry":[%s]}' % (patient(18), patient(19)),
    "junk": '{"resourceType":"Bundle","entry":[%s]} x' % patient(20),
    "mark": '﻿{"resourceType":"Bundle","entry":[%s]}' % patient(21),
}


def test_misleading_texts(spark, monkeypatch):
    files = spark.createDataFrame([(f"{name}.json", text, None) for name, text in TRICKY.items()] * 2, FILES)
    landing = lambda: Landing(lines=spark.createDataFrame([], LINES), files=files)
    whole, documents = loaded(landing()), json_documents(files).collect()
    monkeypatch.setattr(bundles, "LARGE_FILE", 1)
    cut = {r[0] for r in bundles.bundle_entries(files).select("source_file").collect()}
    assert cut == {"strings.json", "nested.json", "around.json", "gaps.json"}
    assert_same_bag(loaded(landing()), whole)
    assert_same_bag(json_documents(files).collect(), documents)


def test_directory_of_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bundles, "LARGE_FILE", 500)
    many = ",\n".join(patient(i) for i in range(40))
    (tmp_path / "large.json").write_text('{"resourceType":"Bundle","entry":[%s]}' % many)
    (tmp_path / "small.json").write_text(patient(50))
    landing = read_landing_directory(spark, str(tmp_path))
    assert landing.large_files.count() == 1
    rows = unbundle(parsed_documents(landing), hash_mode="none").where("resource_type IS NOT NULL")
    assert {(r.entry_index, r.resource_id) for r in rows.collect()} == {(i, f"p{i}") for i in range(40)}


def test_named_file_loads_whatever_its_suffix(spark, tmp_path):
    (tmp_path / "export.txt").write_text('{"resourceType":"Bundle","entry":[\n%s]}' % patient(1))
    (tmp_path / "more.NDJSON").write_text('{"resourceType":"Patient","id":"a"}\n\n{"resourceType":"Patient","id":"b"}\n')

    def found(path):
        rows = unbundle(parsed_documents(read_landing_directory(spark, str(path))), hash_mode="none")
        return {(r.position, r.resource_id) for r in rows.collect()}

    assert found(tmp_path / "export.txt") == {(1, "p1")}
    assert found(tmp_path / "more.NDJSON") == found(tmp_path) == {(1, "a"), (3, "b")}

"""Reading input files: CSV by position, JSON arrays by name, file listing, staging views.
All files are written by the tests themselves."""

from __future__ import annotations

import json
import os

import pytest
from hirescope.plans.validation import validate_source_files
from hirescope.schemas import BENEFITS, COMPANIES, EMPLOYEE_COUNTS, JOB_SKILLS
from hirescope.sources.files import list_source_files, scan_csv, scan_json_array, staging_views
from hirescope.sources.records import checked_records


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_csv_quotes_newlines_and_empty_fields(spark, tmp_path):
    p = write(str(tmp_path / "b.csv"), b'id,flag,text\n1,true,"has, comma\nand ""q"""\n2,,""\n3,false, spaced \n')
    rows = scan_csv(spark, p, BENEFITS).orderBy("job_id").collect()
    assert [tuple(r) for r in rows] == [(1, True, 'has, comma\nand "q"'), (2, None, None), (3, False, " spaced ")]


@pytest.mark.parametrize("body", [b"a,b\n1\n", b"a,b\n1,x,y\n"])
def test_csv_ragged_rows_fail(spark, tmp_path, body):
    p = write(str(tmp_path / "s.csv"), body)
    with pytest.raises(Exception):
        scan_csv(spark, p, JOB_SKILLS).collect()


def test_csv_bad_number_fails(spark, tmp_path):
    p = write(str(tmp_path / "s.csv"), b"a,b\nabc,x\n")
    with pytest.raises(Exception):
        scan_csv(spark, p, JOB_SKILLS).collect()


def test_json_array_by_name(spark, tmp_path):
    body = '﻿[{"company_id": 7, "name": " Acme ", "zip_code": ""}, {"company_id": null, "url": "x"}]'
    p = write(str(tmp_path / "c.json"), body.encode("utf-8"))
    rows = scan_json_array(spark, p, COMPANIES).collect()
    assert rows[0].company_id == 7 and rows[0].name == " Acme " and rows[0].zip_code is None
    assert rows[1].company_id is None and rows[1].url == "x"
    empty = write(str(tmp_path / "e.json"), b"[]")
    assert scan_json_array(spark, empty, COMPANIES).count() == 0


def test_json_leading_zero_fails(spark, tmp_path):
    p = write(str(tmp_path / "o.json"), b'[{"company_id": 012}]')
    with pytest.raises(Exception):
        scan_json_array(spark, p, COMPANIES).collect()


def test_listing_skips_hidden_files(spark, tmp_path):
    write(str(tmp_path / "src" / "a.csv"), b"x\n")
    write(str(tmp_path / "src" / "sub" / "b.json"), b"[]")
    write(str(tmp_path / "src" / ".hidden"), b"x")
    write(str(tmp_path / "src" / "_SUCCESS"), b"")
    rows = list_source_files(spark, str(tmp_path / "src")).collect()
    names = sorted(os.path.basename(r.path) for r in rows)
    assert names == ["a.csv", "b.json"]
    assert {r.length for r in rows} == {2}


def test_staging_views_register_eight_relations(spark, tmp_path):
    root = tmp_path / "in"
    csv = {
        "job_postings": ",".join(f"c{i}" for i in range(27)) + "\n" + "1" + "," * 26 + "\n",
        "benefits": "a,b,c\n1,true,x\n",
        "job_skills": "a,b\n1,IT\n2,SA\n",
        "employee_counts": "a,b,c,d\n5,1,2,1700000000\n",
    }
    for name, body in csv.items():
        write(str(root / f"{name}.csv"), body.encode())
    for name in ("companies", "company_industries", "company_specialities", "job_industries"):
        write(str(root / f"{name}.json"), b'[{"company_id": 1, "job_id": 1}]')
    counts = {r.view_name: r.rows for r in staging_views(spark, str(root)).collect()}
    assert counts["stg_job_skills"] == 2 and len(counts) == 8
    assert spark.table("stg_job_skills").count() == 2


@pytest.mark.parametrize("text", ["12.7", "abc", "1e-1"])
def test_whole_number_columns_reject_fractions(spark, tmp_path, text):
    (tmp_path / "counts.csv").write_text(f"company_id,employee_count,follower_count,time_recorded\n1,{text},2,3\n")
    with pytest.raises(Exception):
        scan_csv(spark, str(tmp_path / "counts.csv"), EMPLOYEE_COUNTS).collect()
    (tmp_path / "counts.csv").write_text("company_id,employee_count,follower_count,time_recorded\n1,12.0,,3\n")
    assert [tuple(r) for r in scan_csv(spark, str(tmp_path / "counts.csv"), EMPLOYEE_COUNTS).collect()] == [(1, 12, None, 3)]


@pytest.mark.parametrize("body", ['[{"company_id": 1, "company_id": 2}]', '[{"company_id": 1} {"company_id": 2}]', '[{"company_id": 1}', '{"company_id": 1}', "[1]", "[{"])
def test_json_that_is_no_array_of_objects_with_single_keys_fails(spark, tmp_path, body):
    p = write(str(tmp_path / "c.json"), body.encode())
    with pytest.raises(Exception):
        scan_json_array(spark, p, COMPANIES).collect()


def test_json_elements_are_cut_outside_strings(spark, tmp_path):
    names = ['a}, {"b', 'quote " and \\ end\\', "{", "}}", "", "é}"]
    objects = [{"company_id": i, "name": n, "extra": {"deep": [{"x": "}"}]}} for i, n in enumerate(names)]
    p = write(str(tmp_path / "c" / "1.json"), json.dumps(objects, indent=1).encode())
    write(str(tmp_path / "c" / "2.json"), json.dumps(objects, ensure_ascii=False).encode())
    write(str(tmp_path / "c" / "3.json"), b" [ ] ")
    rows = scan_json_array(spark, os.path.dirname(p), COMPANIES).collect()
    assert sorted((r.company_id, r.name) for r in rows) == sorted((i, n or None) for i, n in enumerate(names) for _ in "12")


def test_a_record_is_parsed_once_for_all_its_fields(spark):
    records = spark.range(2).selectExpr("cast(id as string) AS text")
    for spec, parser in ((EMPLOYEE_COUNTS, "from_csv("), (COMPANIES, "parseJson(")):
        plan = checked_records(records, spec)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count(parser) == 1

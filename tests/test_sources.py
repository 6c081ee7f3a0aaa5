"""JSON-lines readers on small files written by the test."""

import os

from changeledger.sources import json_files
from changeledger.sources.schemas import EVENT_COLUMNS

# Made-up lines for the test, several of them deliberately broken.
LINES = [
    '{"customer_id": "C1", "first_name": "Ann", "sequence_num": 5, "operation": "INSERT"}',
    '  {"customer_id":"C2","sequence_num":"17","city":"X","source_system":"p"}  ',
    '{"customer_id": "C3", "sequence_num": 9, "address": {"city": "Y", "state": "ZZ"}}\r',
    '',
    '{"customer_id": "C4", "sequence_num": 1,}',
    '{"customer_id": "C5", "sequ',
    '{"customer_id": "C\\u00e9", "sequence_num": -3, "state": null}',
    '{"customer_id": "C6", "sequence_num": "9223372036854775808"}',
    '{"customer_id": "C7", "sequence_num": " 12"}',
]


def write(folder):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "drop-1.jsonl"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(LINES) + "\n")
    return folder


def test_typed_read_keeps_unreadable_lines_visible(spark, scratch):
    folder = write(os.path.join(scratch, "landing"))
    rows = {r.customer_id: r for r in json_files.read_json_typed(spark, folder).collect()}
    assert len(json_files.read_json_typed(spark, folder).collect()) == 8  # the blank line gives no row
    assert rows["C1"].sequence_num == 5 and rows["C1"]._corrupt_record is None
    assert rows["C2"].sequence_num is None and rows["C2"].city == "X"
    assert rows["C2"]._corrupt_record == LINES[1]
    assert rows["C3"].city is None and rows["C3"]._corrupt_record is None
    assert rows["Cé"].sequence_num == -3
    broken = [r for r in json_files.read_json_typed(spark, folder).collect() if r.customer_id is None]
    assert sorted(r._corrupt_record for r in broken) == sorted([LINES[4], LINES[5]])
    assert all(all(r[c] is None for c in EVENT_COLUMNS) for r in broken)


def test_lenient_read_turns_integer_strings_into_numbers(spark, scratch):
    folder = write(os.path.join(scratch, "landing"))
    rows = {r.customer_id: r.sequence_num for r in json_files.read_json_lenient(spark, folder).collect()}
    assert rows == {"C1": 5, "C2": 17, "C3": 9, "Cé": -3, "C6": None, "C7": None}


def test_inferred_schema(spark, scratch):
    folder = write(os.path.join(scratch, "landing"))
    fields = dict(tuple(r) for r in json_files.schema_fields(spark, json_files.infer_json_schema(spark, folder)).collect())
    assert fields["sequence_num"] == "string"  # one string value makes the field a string
    assert fields["address"] == "struct<city:string,state:string>"
    assert fields["state"] == "string" and fields["customer_id"] == "string"
    assert "_corrupt_record" not in fields


def test_only_lines_that_are_one_object_count(spark, scratch):
    """Deliberately broken lines, made up for the test."""
    folder = os.path.join(scratch, "strict")
    os.makedirs(folder)
    lines = ['{"customer_id": 12}', '{"customer_id": "A", "city": {"x": 1}}', '[{"customer_id":"L"},{"customer_id":"M"}]',
             '{"customer_id":"B"} {"customer_id":"C"}', '{"customer_id":"D"} tail', '   ', '{"customer_id":"E","sequence_num":"12\\n"}',
             '{"customer_id":"F","sequence_num":true}', '{"customer_id":"G","sequence_num":7}']
    with open(os.path.join(folder, "a.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = json_files.read_json_typed(spark, folder).collect()
    assert len(rows) == len(lines)
    clean = [r for r in rows if r._corrupt_record is None]
    assert [(r.customer_id, r.sequence_num) for r in clean] == [("G", 7)]
    assert {r.customer_id for r in rows} == {None, "A", "E", "F", "G"}
    lenient = {(r.customer_id, r.sequence_num) for r in json_files.read_json_lenient(spark, folder).collect()}
    assert lenient == {(None, None), ("A", None), ("E", None), ("F", None), ("G", 7)}
    fields = json_files.infer_json_schema(spark, folder).fieldNames()
    assert fields == ["city", "customer_id", "sequence_num"]


def test_each_line_is_parsed_once(spark, scratch):
    plan = json_files.read_json_typed(spark, write(os.path.join(scratch, "landing")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_only_lines_that_hold_more_than_their_fields_are_examined(spark):
    """Lines that a plain JSON reader would misread, made up for the test, and a plain one."""
    lines = ['{"customer_id": "C1", "city": "A B", "sequence_num": 5}', '{"customer_id":"C2","city":7}', '{"customer_id":"C3"} {"city":"X"}',
             '{"customer_id":"C4","customer_id":"C5"}', "{'customer_id':'C6'}", '[{"customer_id":"C7"}]', '{"sequence_num":5.0}', '{"city":null}']
    fed = spark.createDataFrame([(line,) for line in lines], "value string")
    plain = json_files._with_plain_fields(fed, json_files.EVENT_SCHEMA.fields)
    assert [r.value for r in plain.where("_is_plain").collect()] == lines[:1]
    rows = json_files._parse(fed, json_files.EVENT_SCHEMA_WITH_CORRUPT).select("customer_id", "city", "sequence_num", "_corrupt_record")
    nothing = [(None, None, None, line) for line in lines[2:6]]
    assert [tuple(r) for r in rows.collect()] == [("C1", "A B", 5, None), ("C2", None, None, lines[1]), *nothing, (None, None, None, lines[6]),
                                                  (None, None, None, None)]

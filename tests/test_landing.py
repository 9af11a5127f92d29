"""Parsing delivered CSV and JSON-lines files, quarantine and merge by txn_id."""

from __future__ import annotations

import datetime
import json
import os
import tempfile

from rarecatch.operators.ingest import ingest_batch, quarantine_table, typed_table
from rarecatch.sources import landing
from rarecatch.sources.tables import LANDING_LINES_SCHEMA, RECORD_COLUMNS

ARRIVED = datetime.datetime(2016, 3, 1, 12, 0, 0)


def _record(txn_id, **overrides):
    # An invented authorisation record, made up for the test.
    rec = {
        "txn_id": txn_id, "accountNumber": 100000001, "customerId": 100000001, "creditLimit": 5000.0,
        "availableMoney": 4000.5, "transactionDateTime": "2016-02-03T04:05:06", "transactionAmount": 12.34,
        "merchantName": "Test Shop #1", "acqCountry": "US", "merchantCountryCode": "US",
        "posEntryMode": "05", "posConditionCode": "01", "merchantCategoryCode": "dining",
        "currentExpDate": "06/2030", "accountOpenDate": "2010-01-02", "dateOfLastAddressChange": "2012-03-04",
        "cardCVV": 123, "enteredCVV": 123, "cardLast4Digits": 4321, "transactionType": "PURCHASE",
        "echoBuffer": "", "currentBalance": 999.5, "merchantCity": "", "merchantState": "", "merchantZip": "",
        "cardPresent": True, "posOnPremises": "", "recurringAuthInd": "", "expirationDateKeyInMatch": False,
        "isFraud": False,
    }
    rec.update(overrides)
    return rec


def _csv_value(v):
    if isinstance(v, bool):
        return "True" if v else "False"
    text = str(v)
    if "," in text or '"' in text:
        return '"' + text.replace('"', '""') + '"'
    return text


def _lines(files, start_id=1):
    rows, line_id = [], start_id
    for name, lines, arrived in files:
        for no, line in enumerate(lines, 1):
            rows.append((line_id, name, no, line, arrived))
            line_id += 1
    return rows


def _csv_file(records):
    return [",".join(RECORD_COLUMNS)] + [",".join(_csv_value(r[c]) for c in RECORD_COLUMNS) for r in records]


def _frame(spark, rows):
    return spark.createDataFrame(rows, LANDING_LINES_SCHEMA)


def test_csv_fields_handle_quotes(spark):
    df = spark.createDataFrame([('a,"b,c",,"x""y",',)], "line string")
    assert df.select(landing.csv_fields(df.line)).first()[0] == ["a", "b,c", "", 'x"y', ""]


def test_json_quoted_numbers_and_empty_strings(spark):
    rec = _record(7, cardCVV="0386", enteredCVV="", merchantCity="")
    rows = _lines([("feed/a.jsonl", [json.dumps(rec)], ARRIVED)])
    got = landing.jsonl_scan(_frame(spark, rows)).first()
    assert got.cardCVV == 386 and got.enteredCVV is None and got.merchantCity == ""
    assert got.transactionDateTime == datetime.datetime(2016, 2, 3, 4, 5, 6)


def test_malformed_reasons(spark):
    good = _record(1)
    bad_value = _record(2, cardCVV="12a")
    missing = {k: v for k, v in _record(3).items() if k != "merchantZip"}
    csv_lines = _csv_file([_record(4), _record(5, cardLast4Digits="0042")])
    csv_lines.append(csv_lines[1].rsplit(",", 1)[0])  # one field short
    csv_lines.append(csv_lines[1] + "\r")  # trailing carriage return is fine
    csv_lines.append("")  # blank line is skipped
    files = [
        ("feed/b.jsonl", [json.dumps(good), json.dumps(bad_value), json.dumps(missing), '{"txn_id": 9', ""], ARRIVED),
        ("feed/c.csv", csv_lines, ARRIVED),
    ]
    got = {(r.file_name, r.line_no): r.reason for r in landing.malformed_lines(_frame(spark, _lines(files))).collect()}
    assert got == {
        ("feed/b.jsonl", 2): "bad_value",
        ("feed/b.jsonl", 3): "missing_field",
        ("feed/b.jsonl", 4): "not_json",
        ("feed/c.csv", 4): "field_count",
    }


def test_csv_scan_infers_types(spark):
    files = [("feed/c.csv", _csv_file([_record(4), _record(5, cardLast4Digits="0042")]), ARRIVED)]
    df = landing.csv_scan(_frame(spark, _lines(files)))
    types = dict(df.dtypes)
    assert types["txn_id"] == "int" and types["posEntryMode"] == "int"
    assert types["cardPresent"] == "boolean" and types["accountOpenDate"] == "date"
    assert types["merchantZip"] == "string" and types["creditLimit"] == "double"
    assert sorted(r.cardLast4Digits for r in df.collect()) == [42, 4321]


def test_ingest_merges_first_arrival_and_is_idempotent(spark):
    later = ARRIVED + datetime.timedelta(days=1)
    first = [("feed/1.jsonl", [json.dumps(_record(1)), json.dumps(_record(2))], ARRIVED)]
    resend = [
        ("feed/resend_1.jsonl", [json.dumps(_record(1, merchantName="Other")), json.dumps(_record(3))], later),
        ("feed/2.csv", _csv_file([_record(2, merchantName="Later Name")]) + ["broken,line"], later),
    ]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, quarantine = os.path.join(root, "t"), os.path.join(root, "q")
    ingest_batch(_frame(spark, _lines(first)), table, quarantine)
    ingest_batch(_frame(spark, _lines(resend, 100)), table, quarantine)
    ingest_batch(_frame(spark, _lines(resend, 100)), table, quarantine)
    got = {r.txn_id: (r.merchantName, r.source_file) for r in typed_table(spark, table).collect()}
    assert got == {
        1: ("Test Shop #1", "feed/1.jsonl"),
        2: ("Test Shop #1", "feed/1.jsonl"),
        3: ("Test Shop #1", "feed/resend_1.jsonl"),
    }
    assert [(r.file_name, r.reason) for r in quarantine_table(spark, quarantine).collect()] == [
        ("feed/2.csv", "field_count")
    ]


def test_file_readers(spark):
    from rarecatch.sources.files import read_csv, read_jsonl

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    csv_path, json_path = os.path.join(root, "t.csv"), os.path.join(root, "t.jsonl")
    with open(csv_path, "w") as fh:
        fh.write("a,b,c\n0123,,True\n7,\"x,y\",False\n")
    with open(json_path, "w") as fh:
        fh.write(json.dumps(_record(5, cardCVV="0386", enteredCVV="")) + "\n")
    csv_rows = read_csv(spark, csv_path).orderBy("a").collect()
    assert [(r.a, r.b, r.c) for r in csv_rows] == [(7, "x,y", False), (123, None, True)]
    rec = read_jsonl(spark, json_path).first()
    assert (rec.cardCVV, rec.enteredCVV, rec.merchantCity) == (386, None, "")


def test_ingest_rewrites_when_an_earlier_arrival_shows_up(spark):
    from rarecatch.sources import versioned

    early = ARRIVED - datetime.timedelta(days=2)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, quarantine = os.path.join(root, "t"), os.path.join(root, "q")
    ingest_batch(_frame(spark, _lines([("feed/late.jsonl", [json.dumps(_record(1, merchantName="Late"))], ARRIVED)])), table, quarantine)
    ingest_batch(_frame(spark, _lines([("feed/more.jsonl", [json.dumps(_record(2))], ARRIVED)], 10)), table, quarantine)
    before = versioned.segments(spark, table)
    assert len(before) == 2
    ingest_batch(_frame(spark, _lines([("feed/early.jsonl", [json.dumps(_record(1, merchantName="Early"))], early)], 20)), table, quarantine)
    after = versioned.segments(spark, table)
    assert len(after) == 2 and set(before) & set(after) == {before[1]}
    got = {r.txn_id: r.merchantName for r in typed_table(spark, table).collect()}
    assert got == {1: "Early", 2: "Test Shop #1"}


def test_only_one_complete_json_object_is_a_record(spark):
    # Deliberately broken lines, made up for the test.
    good = json.dumps(_record(1))
    bad = [good + " trailing", good + good, good.replace('"', "'"), "NaN", "[" + good + "]", good + ',{"a":1}', good[:-3], '"text"', "null", good + ",", good + "]["]
    rows = _lines([("feed/a.jsonl", [good, *bad, " " + good + " "], ARRIVED)])
    assert sorted(r.line_id for r in landing.jsonl_scan(_frame(spark, rows)).collect()) == [1, len(bad) + 2]
    found = {r.line_id: r.reason for r in landing.malformed_lines(_frame(spark, rows)).collect()}
    assert found == {i + 2: "not_json" for i in range(len(bad))}


def test_very_long_quoted_csv_field(spark):
    name = 'a "quoted", name ' * 4000
    rows = _lines([("feed/a.csv", _csv_file([_record(1, merchantName=name)]), ARRIVED)])
    assert landing.csv_scan(_frame(spark, rows)).first().merchantName == name
    assert landing.malformed_lines(_frame(spark, rows)).count() == 0


def test_file_sent_again_under_its_own_name(spark):
    lines = _csv_file([_record(1), _record(2)])
    later = ARRIVED + datetime.timedelta(days=1)
    rows = _lines([("feed/a.csv", lines, ARRIVED), ("feed/a.csv", lines, later)])
    assert sorted(r.line_id for r in landing.csv_scan(_frame(spark, rows)).collect()) == [2, 3, 5, 6]


def test_lines_of_unknown_files_are_reported(spark):
    rows = _lines([("feed/a.txt", [json.dumps(_record(1)), ""], ARRIVED)])
    assert [(r.line_id, r.reason) for r in landing.malformed_lines(_frame(spark, rows)).collect()] == [(1, "unknown_format")]


def test_record_without_id_is_ingested_once(spark, tmp_path):
    frame = _frame(spark, _lines([("feed/a.jsonl", [json.dumps(_record("")), json.dumps(_record(2))], ARRIVED)]))
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    for _ in range(3):
        ingest_batch(frame, table, quarantine)
        assert sorted(r.txn_id or 0 for r in typed_table(spark, table).collect()) == [0, 2]


def test_early_arrival_rewrites_only_its_bucket(spark, tmp_path):
    from rarecatch.operators.ingest import BUCKET, bucket_of
    from rarecatch.sources import versioned

    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    later = [json.dumps(_record(i, merchantName="later")) for i in range(1, 41)]
    ingest_batch(_frame(spark, _lines([("feed/b.jsonl", later, ARRIVED)])), table, quarantine)
    before = set(versioned.segments(spark, table))
    sooner = ARRIVED - datetime.timedelta(days=1)
    batch = [json.dumps(_record(i, merchantName="sooner")) for i in (7, 99)]
    ingest_batch(_frame(spark, _lines([("feed/a.jsonl", batch, sooner)], 500)), table, quarantine)
    bucket = spark.createDataFrame([(7,)], "txn_id long").select(bucket_of()).first()[0]
    assert {x.rpartition("/")[2] for x in before - set(versioned.segments(spark, table))} == {f"{BUCKET}={bucket}"}
    names = {r.txn_id: r.merchantName for r in typed_table(spark, table).collect()}
    assert names == {i: "later" for i in range(1, 41)} | {7: "sooner", 99: "sooner"}


def test_header_with_repeated_and_empty_names(spark):
    """The first of equal names counts; two trailing commas make two empty names."""
    header, line = ",".join([*RECORD_COLUMNS, "txn_id", "", ""]), _csv_file([_record(7)])[1]
    rows = _frame(spark, _lines([("feed/a.csv", [header, f"{line},8,x,y"], datetime.datetime(2016, 1, 1))]))
    record = landing.csv_records(rows).first()["record"]
    assert (record["txn_id"], record[""], record["merchantName"]) == ("7", "x", "Test Shop #1")

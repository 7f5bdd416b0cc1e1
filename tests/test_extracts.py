"""The CSV-extract and INSERT-dump readers on hand-written files.

The rows are made up for the tests; they carry the awkward cases the
formats allow: a byte-order mark, quoted commas, doubled quotes, empty text
next to null, curly apostrophes, U+FFFD, and non-row lines in dumps.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from carenet.sources.extracts import read_csv_extract, read_insert_dump


def _write(name: str, text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_csv_extract_keeps_values_exactly(spark):
    text = ("﻿diseaseID,diseaseName,description\n"
            '1,"Flu, seasonal","said ""rest"", then fluids"\n'
            '2," Cold ",""\n'
            "3,\"Ache’s\",\n"
            '4,"Bad�name","x"\n')
    rows = {r["diseaseID"]: r for r in read_csv_extract(spark, _write("d.csv", text), "disease").collect()}
    assert rows[1]["diseaseName"] == "Flu, seasonal"
    assert rows[1]["description"] == 'said "rest", then fluids'
    assert rows[2]["diseaseName"] == " Cold " and rows[2]["description"] == ""
    assert rows[3]["diseaseName"] == "Ache’s" and rows[3]["description"] is None
    assert rows[4]["diseaseName"] == "Bad�name"


def test_csv_extract_person_flattens_patient(spark):
    text = ("﻿personID,personName,phoneNumber,gender,addressID,ssn,dob\n"
            '7,"Ann O’Neil",5551234567,"female",3,123,1980-02-29\n'
            '8,"Bob",,"male",,,\n')
    rows = {r["personID"]: r for r in read_csv_extract(spark, _write("p.csv", text), "person").collect()}
    assert rows[7]["dob"] == dt.date(1980, 2, 29) and rows[7]["ssn"] == 123
    assert rows[8]["phoneNumber"] is None and rows[8]["dob"] is None


def test_insert_dump_parses_value_lines_only(spark):
    text = ("-- rows of insuranceplan\n"
            "\n"
            "create table insuranceplan (uin string, planName string, companyID bigint, dump_line int);\n"
            "insert into insuranceplan values('U1', 'Plan (Gold), ''Plus''', 3, 1);\n"
            "INSERT INTO insuranceplan VALUES ('U�2', NULL, NULL, 2);\n"
            "insert into insuranceplan values('U3', 'He said \"hi\"', 4, 3);\n")
    rows = {r["dump_line"]: r for r in read_insert_dump(spark, _write("ip.sql", text), "insuranceplan").collect()}
    assert len(rows) == 3
    assert rows[1]["planName"] == "Plan (Gold), 'Plus'" and rows[1]["companyID"] == 3
    assert rows[2]["uin"] == "U�2" and rows[2]["planName"] is None and rows[2]["companyID"] is None
    assert rows[3]["planName"] == 'He said "hi"'


def test_insert_dump_timestamps_and_other_tables_skipped(spark):
    text = ("insert into address values(5, '5 Main St', ' Springfield', 'al', NULL, '2021-03-04 05:06:07.123456');\n"
            "insert into disease values(1, 'Flu', 'x');\n")
    rows = read_insert_dump(spark, _write("a.sql", text), "address").collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["city"] == " Springfield" and r["zip"] is None
    assert r["added_at"] == dt.datetime(2021, 3, 4, 5, 6, 7, 123456)


def test_quoted_null_is_text(spark, tmp_path):
    (tmp_path / "dump.sql").write_text("insert into disease values (1, 'NULL', NULL);\ninsert into disease values (2, 'it''s, so', '');\n")
    rows = read_insert_dump(spark, str(tmp_path / "dump.sql"), "disease").collect()
    assert sorted(map(tuple, rows)) == [(1, "NULL", None), (2, "it's, so", "")]

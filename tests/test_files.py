"""Downloaded feed files: ZIP archives, the exploit CSV and sitemap XML; strict appends and field deletes."""

from __future__ import annotations

import os
import zipfile

import pytest
from advisorylake.sources import files
from helpers import rows


def test_zip_members_are_read_in_slices(spark, scratch):
    archive = os.path.join(scratch, "all.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for i in range(23):
            zf.writestr(f"PyPI/OSV-{i}.json", '{"id": "OSV-%d", "summary": "é"}' % i)
        zf.writestr("README.md", "not a document")
        zf.writestr("PyPI/OSV-1.json.sig", "signature")
    got = files.read_zip_members(spark, archive, n_slices=4)
    assert got.count() == 23
    assert rows(got.filter("path = 'PyPI/OSV-7.json'")) == [("PyPI/OSV-7.json", '{"id": "OSV-7", "summary": "é"}')]


def test_exploit_csv_keeps_quotes_newlines_and_empty_fields(spark, scratch):
    path = os.path.join(scratch, "files_exploits.csv")
    header = "id,file,description,date_published,author,type,platform,port,date_added,date_updated,verified,codes,tags,aliases,screenshot_url,application_url,source_url"
    # Made-up listing rows.
    body = '1,exploits/a.txt,"says ""hi""\nthen more",2020-01-01,me,webapps,php,,2020-01-02,2020-01-03,1,CVE-2020-1;OSVDB-2,,,,,\n'
    with open(path, "w") as fh:
        fh.write(header + "\n" + body)
    got = files.read_exploit_csv(spark, path).first()
    assert got["description"] == 'says "hi"\nthen more' and got["port"] == "" and got["source_url"] == ""


def test_envelope_csv_keeps_quotes_newlines_padding_and_microseconds(spark, scratch):
    import datetime as dt

    from advisorylake.sinks.envelope_csv import read_envelope_csv, write_envelope_csv

    # Made-up envelope rows.
    when = dt.datetime(2026, 1, 2, 3, 4, 5, 123456)
    rows_in = [("A", when, when, '{"summary": " padded, \\"quoted\\"\\nline "}'), ("B", when, when, '{"x": "a,b"}'),
               ("C", when, when, '{\n  "x": "indented, \\"on\\"",\n  "y": 1\n}\n')]
    table = spark.createDataFrame(rows_in, "id string, published timestamp, modified timestamp, data string")
    path = os.path.join(scratch, "envelopes")
    write_envelope_csv(table, path)
    back = sorted(tuple(r) for r in read_envelope_csv(spark, path).collect())
    assert back == sorted(rows_in)

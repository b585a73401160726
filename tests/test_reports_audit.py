"""Product report, export, name matching, XML event shredding and the audit log."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.expressions import collated_equals
from quarry.operators.xml_events import shred_events
from quarry.plans import audit as A
from quarry.plans import reports as R
from quarry.session import fresh_workspace
from quarry.sources.export import export_report, read_export
from quarry.sources.relational import read_relational

JOBS = {
    "product_report": R.product_report_job,
    "product_report_export": R.product_report_export_job,
    "product_name_match": R.product_name_match_job,
}


def test_bad_report_parameter_fails(spark, sf001):
    with pytest.raises(ValueError):
        R.product_report_job(spark, sf001, ["310", "abc"])


def test_export_layout_and_manifest(spark, sf001):
    rows = R.product_report_job(spark, sf001)
    base = fresh_workspace(spark, "test_export")
    export = export_report(rows, "product_key", base, "product_report", dt.datetime(2026, 1, 10, 9, 30))
    assert export.folder.endswith("product_report_20260110093000")
    subs = sorted(os.listdir(export.folder.replace("file:", "")))
    assert [s for s in subs if s.startswith("product_key=")] == [f"product_key={k}" for k in sorted(["1", "2", "310"])]
    assert sorted(int(r.product_key) for r in export.manifest.collect()) == [1, 2, 310]
    with open(os.path.join(export.folder, "product_key=310", [f for f in os.listdir(os.path.join(export.folder, "product_key=310")) if f.endswith(".csv")][0])) as fh:
        assert fh.readline().strip() == "english_product_name"


def test_export_to_unwritable_folder_raises(spark, sf001, tmp_path):
    blocker = tmp_path / "not_a_folder"
    blocker.write_text("a file where the export folder should go")
    rows = R.product_report_job(spark, sf001)
    with pytest.raises(Exception):
        export_report(rows, "product_key", str(blocker), "product_report", dt.datetime(2026, 1, 10))


def test_name_match_laws(spark):
    # Made-up product names: case, trailing and leading blanks, and an accented letter.
    df = spark.createDataFrame(
        [(1, "Trail Bottle"), (2, "trail bottle  "), (3, " trail bottle"), (4, "trail bottlé")],
        "product_key long, english_product_name string",
    )
    for value in ["TRAIL BOTTLE", "trail bottle   ", "Trail Bottle"]:
        assert sorted(r.product_key for r in R.product_name_match(df, value).collect()) == [1, 2]
    assert sorted(r.product_key for r in R.product_name_match(df, "trail bottle", "UTF8_LCASE_RTRIM").collect()) == [1, 2]


def test_relational_reader_builds_partitioned_read(spark, monkeypatch):
    calls = {}

    def fake_jdbc(url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None, **kw):
        calls.update(url=url, table=table, column=column, lower=lowerBound, upper=upperBound, n=numPartitions, props=properties)
        return "frame"

    monkeypatch.setattr(type(spark.read), "jdbc", lambda self, *a, **k: fake_jdbc(*a, **k))
    assert read_relational(spark, "jdbc:x://h/db", "dbo.DimProduct", column="ProductKey", num_partitions=8, lower=1, upper=606) == "frame"
    assert calls["column"] == "ProductKey" and calls["n"] == 8 and (calls["lower"], calls["upper"]) == (1, 606)
    assert calls["props"]["fetchsize"] == "10000"


def _events(spark):
    # Made-up change events: a full one, one without object, one without type, one with CDATA
    # and a repeated element, and one that is not XML at all.
    docs = [
        (1, "<EVENT_INSTANCE><EventType>CREATE_TABLE</EventType><SchemaName>dbo</SchemaName><ObjectName>t1</ObjectName>"
            "<TSQLCommand><CommandText>CREATE TABLE dbo.t1 (a int)</CommandText></TSQLCommand></EVENT_INSTANCE>"),
        (2, "<EVENT_INSTANCE><EventType>ALTER_TABLE</EventType><SchemaName>dbo</SchemaName>"
            "<TSQLCommand><CommandText>ALTER TABLE x</CommandText></TSQLCommand></EVENT_INSTANCE>"),
        (3, "<EVENT_INSTANCE><SchemaName>dbo</SchemaName><ObjectName>t3</ObjectName>"
            "<TSQLCommand><CommandText>DROP TABLE t3</CommandText></TSQLCommand></EVENT_INSTANCE>"),
        (4, "<EVENT_INSTANCE><EventType>CREATE_VIEW</EventType><EventType>SECOND</EventType><SchemaName>s</SchemaName>"
            "<ObjectName>v</ObjectName><TSQLCommand><CommandText><![CDATA[CREATE VIEW v AS SELECT '<x>' AS c]]></CommandText>"
            "</TSQLCommand></EVENT_INSTANCE>"),
        (5, "not xml"),
    ]
    return spark.createDataFrame(docs, "event_id long, xml_event string")


def test_shred_first_element_and_missing_nodes(spark):
    got = {r.event_id: r for r in shred_events(_events(spark)).collect()}
    assert got[1].summary == "CREATE_TABLE - dbo.t1"
    assert got[2].object_name is None and got[2].summary is None
    assert got[3].event_type is None
    assert got[4].event_type == "CREATE_VIEW" and got[4].command == "CREATE VIEW v AS SELECT '<x>' AS c"
    assert got[5].well_formed is False and got[5].event_type is None


def test_audit_log_append_rejects_and_replays(spark):
    log = fresh_workspace(spark, "test_audit")
    when = dt.datetime(2026, 1, 10, 9, 30)
    first = A.append_audit_log(_events(spark), log, batch_id=7, user="etl", posted_at=when)
    rows = sorted((r.database_log_id, r.event, r.object_name) for r in first.log.collect())
    assert rows == [(1, "CREATE_TABLE", "t1"), (2, "ALTER_TABLE", None), (3, "CREATE_VIEW", "v")]
    assert sorted(r.event_id for r in first.rejects.collect()) == [3, 5]
    again = A.append_audit_log(_events(spark), log, batch_id=7, user="etl", posted_at=when)
    assert again.appended is False and again.log.count() == 3
    more = A.append_audit_log(_events(spark).where(F.col("event_id") == 1), log, batch_id=8, user="etl", posted_at=when)
    assert sorted(r.database_log_id for r in more.log.collect()) == [1, 2, 3, 4]


def test_export_keeps_names_unchanged(spark):
    names = [" outer blanks ", 'a "quoted" name', "two\nlines", "back\\slash", "a,b"]
    df = spark.createDataFrame([*enumerate(names)], "key int, name string")
    export = export_report(df, "key", fresh_workspace(spark, "names"), "report", dt.datetime(2024, 1, 2))
    assert {(r.key, r.name) for r in read_export(spark, export.folder, df.schema).collect()} == {*enumerate(names)}


def test_sharp_s_is_not_two_letters(spark):
    df = spark.createDataFrame([("Stra\u00dfe ",), ("strasse",)], "name string")
    assert [r.name for r in df.where(collated_equals("name", "STRASSE")).collect()] == ["strasse"]

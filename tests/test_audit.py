"""Event documents, the audit log and the latest change of each object."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators.xml_events import read_event
from quarry.plans import audit as A
from quarry.session import fresh_workspace
from quarry.sources.tables import Tables
from quarry.streaming.audit import audit_log_stream, audit_log_stream_job
from quarry.streaming.common import folder_stream
from tests.conftest import data_dir

COLUMNS = "event_id bigint, posted_at timestamp_ntz, database_user string, xml_event string"


def event(kind="ALTER_TABLE", schema="dbo", name="t", command="ALTER TABLE t", extra=""):
    """A made-up event document; parts given as None are left out."""
    parts = [("EventType", kind), ("SchemaName", schema), ("ObjectName", name), ("TSQLCommand", command)]
    return f"<EVENT_INSTANCE>{extra}{''.join(f'<{t}>{v}</{t}>' for t, v in parts if v is not None)}</EVENT_INSTANCE>"


@pytest.mark.parametrize(
    "document, fields",
    [
        (event(), ("ALTER_TABLE", "dbo", "t", "ALTER TABLE t")),
        ("<!-- first --><?note x?>\n" + event(), ("ALTER_TABLE", "dbo", "t", "ALTER TABLE t")),
        ('<?xml version="1.0" encoding="utf-16"?>' + event(name="é"), ("ALTER_TABLE", "dbo", "é", "ALTER TABLE t")),
        (event(kind="A<b>B</b>C<!-- no -->D"), ("ABCD", "dbo", "t", "ALTER TABLE t")),
        (event(command="<CommandText>a &lt; b &#233;<![CDATA[<&>]]>\n</CommandText>"), ("ALTER_TABLE", "dbo", "t", "a < b é<&>\n")),
        (event(extra="<EventType>FIRST</EventType><x><ObjectName>inner</ObjectName></x>"), ("FIRST", "dbo", "t", "ALTER TABLE t")),
        (event(kind="", schema=None, name=None), ("", None, None, "ALTER TABLE t")),
        (event(kind=None), (None, "dbo", "t", "ALTER TABLE t")),
    ],
)
def test_fields_of_sound_documents(document, fields):
    assert read_event(document) == (True, *fields)


@pytest.mark.parametrize(
    "document",
    [None, "", "text", event()[:-1], event() + "<x/>", event(name="a & b"), event(name="<b>x</i>"), event(name="&unknown;"),
     "<OTHER><EventType>A</EventType></OTHER>", event(extra="<a x='1' x='2'/>"), event(name="\x01"), event(name="\ud800")],
)
def test_broken_documents(document):
    assert read_event(document) == (False, None, None, None, None)


def brute_force(rows):
    """Changes, latest event and its fields for each object, row by row."""
    objects = {}
    for event_id, posted_at, user, document in rows:
        sound, kind, schema, name, command = read_event(document)
        if sound and kind is not None and command is not None and name is not None:
            key = (schema.rstrip(" ").lower() if schema is not None else None, name.rstrip(" ").lower())
            objects.setdefault(key, []).append((posted_at, event_id, schema, name, kind, command, user))
    return sorted(
        ((e[-1][2], e[-1][3], len(e), e[-1][4], e[-1][5], e[-1][0], e[-1][6], e[-1][4].startswith("DROP_")) for e in map(sorted, objects.values())),
        key=str,
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_changes_equal_brute_force(spark, scale):
    events = Tables(spark, data_dir(scale)).change_event
    folder = fresh_workspace(spark, "changes")
    found = A.schema_object_changes(events, folder)
    rows = [tuple(r) for r in events.collect()]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows)
    shuffled = A.schema_object_changes(events.orderBy(F.rand(1)), fresh_workspace(spark, "changes"))
    assert sorted(map(tuple, shuffled.collect()), key=str) == brute_force(rows)
    invalid = {r.event_id: r.xml_event for r in A.read_invalid_events(spark, folder).collect()}
    assert invalid == {r[0]: r[3] for r in rows if None in [read_event(r[3])[i] for i in (1, 4)]}


def test_names_and_ties(spark):
    day = dt.datetime(2026, 1, 10)
    rows = [
        (1, day, "a", event(name="T ", kind="CREATE_TABLE")), (3, day, "b", event(name="t", schema="DBO")),
        (2, day, "c", event(name="t", kind="DROP_TABLE")), (4, day, "d", event(schema=None)), (5, day, "e", event(name=None)),
        (6, day, "f", event(command=None)), (7, day, "g", None),
    ]
    found = A.schema_object_changes(spark.createDataFrame(rows, COLUMNS), fresh_workspace(spark, "changes")).collect()
    assert sorted((r.schema_name or "", r.object_name, r.change_count, r.last_changed_by) for r in found) == [
        ("", "t", 1, "d"), ("DBO", "t", 3, "b")
    ]
    assert A.schema_object_changes(spark.createDataFrame([], COLUMNS), fresh_workspace(spark, "changes")).count() == 0


def test_log_holds_every_valid_event_once(spark):
    root = data_dir("sf0.01")
    events = {r.event_id: r for r in Tables(spark, root).change_event.collect()}
    valid = {i for i, r in events.items() if None not in [read_event(r.xml_event)[n] for n in (1, 4)]}
    path = fresh_workspace(spark, "log")
    log = A.audit_log_append_job(spark, root, path).collect()
    assert sorted(r.database_log_id for r in log) == [*range(1, len(valid) + 1)]
    assert sorted((r.post_time, r.database_user, r.xml_event) for r in log) == sorted(
        (events[i].posted_at, events[i].database_user, events[i].xml_event) for i in valid
    )
    rejects = {r.event_id: r.xml_event for r in A.read_rejects(spark, path).collect()}
    assert rejects == {i: r.xml_event for i, r in events.items() if i not in valid}
    streamed = audit_log_stream_job(spark, root).drop("batch_id").collect()
    assert sorted(map(str, streamed)) == sorted(map(str, A.read_log(spark, path).drop("batch_id").collect()))


def test_replay_after_a_half_written_batch(spark, monkeypatch):
    path, day = fresh_workspace(spark, "log"), dt.datetime(2026, 1, 10)
    batches = [spark.createDataFrame([(i, day, "u", event(name=f"t{i}")) for i in ids], COLUMNS) for ids in ((1, 2), (3, 4, 5))]
    A.append_audit_log(batches[0], path, batch_id=0)

    def lost(*_):
        raise OSError("the storage went away")

    with monkeypatch.context() as broken:
        broken.setattr(A.BatchLog, "commit", lost)
        with pytest.raises(OSError):
            A.append_audit_log(batches[1], path, batch_id=1)
    assert A.read_log(spark, path).count() == 2
    for _ in range(2):
        log = A.append_audit_log(batches[1], path, batch_id=1).log
        assert sorted((r.database_log_id, r.object_name) for r in log.collect()) == [(i, f"t{i}") for i in range(1, 6)]


def test_stream_resumes_with_files_pending(spark, monkeypatch):
    """The stream stops between writing and committing its second batch, then goes on."""
    folder, day = fresh_workspace(spark, "stream"), dt.datetime(2026, 1, 10)
    for i in range(4):
        documents = [(10 * i + j, day, "u", event(name=f"t{i}{j}") if j else "broken") for j in range(3)]
        spark.createDataFrame(documents, COLUMNS).coalesce(1).write.mode("append").parquet(f"{folder}/incoming")

    def run():
        source = folder_stream(spark, f"{folder}/incoming", COLUMNS)
        return audit_log_stream(source, f"{folder}/log", f"{folder}/checkpoint")

    commit = A.BatchLog.commit

    def stop_at_second(self, attempt, batch_id, last_key):
        if batch_id == 1:
            raise OSError("the storage went away")
        commit(self, attempt, batch_id, last_key)

    with monkeypatch.context() as broken:
        broken.setattr(A.BatchLog, "commit", stop_at_second)
        with pytest.raises(Exception, match="the storage went away"):
            run()
    assert A.read_log(spark, f"{folder}/log").count() == 2
    log = run().collect()
    assert sorted(r.database_log_id for r in log) == [*range(1, 9)]
    assert {r.object_name for r in log} == {f"t{i}{j}" for i in range(4) for j in (1, 2)}
    assert A.read_rejects(spark, f"{folder}/log").count() == 4

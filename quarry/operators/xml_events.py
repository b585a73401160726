"""Shredding schema-change event documents (XML) into columns.

Each event is one XML document whose root is ``EVENT_INSTANCE``, with child elements such as
``EventType``, ``SchemaName``, ``ObjectName`` and ``TSQLCommand``. Spark's own XML functions don't
tell a broken document from a sound one: they skip what they don't ask for, or fail the job. So an
XML parser reads each document once, in batches on the executors.
"""

from __future__ import annotations

from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROOT = "EVENT_INSTANCE"
FIELDS = {"event_type": "EventType", "schema_name": "SchemaName", "object_name": "ObjectName", "command": "TSQLCommand"}


def read_event(document: str | None) -> tuple[bool, str | None, str | None, str | None, str | None]:
    """Whether a document is well-formed XML with an event as its root, and the event's fields.

    A field is all text inside the first element of its name directly below the root, with entities
    and CDATA sections resolved; without such an element it is None.
    """
    nothing = (False, None, None, None, None)
    if document is None:
        return nothing
    try:
        root = ElementTree.fromstring(document)
    except (ElementTree.ParseError, UnicodeEncodeError):
        return nothing
    if root.tag != ROOT:
        return nothing
    elements = [root.find(name) for name in FIELDS.values()]
    return True, *(None if e is None else "".join(e.itertext()) for e in elements)


def _read_events(documents: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([read_event(d) for d in documents], columns=["well_formed", *FIELDS])


def shred_events(df: DataFrame, xml_col: str = "xml_event") -> DataFrame:
    """Add well_formed, event_type, schema_name, object_name, command and a summary column.

    ``summary`` is ``event_type - schema.object`` (NULL when a part is missing). Documents that are
    NULL, broken or have another root get NULL fields and ``well_formed = false``.
    """
    fields = "well_formed boolean, event_type string, schema_name string, object_name string, command string"
    # Marked as nondeterministic so that filters on the fields don't parse each document again.
    read_events = F.pandas_udf(_read_events, fields).asNondeterministic()
    parsed = df.withColumn("_event", read_events(xml_col)).select(*df.columns, "_event.*")
    return parsed.withColumn(
        "summary",
        F.concat(F.col("event_type"), F.lit(" - "), F.col("schema_name"), F.lit("."), F.col("object_name")),
    )


def event_is_valid(shredded: DataFrame) -> Column:
    """An event can be logged when it is well formed and has an event type and a command."""
    return F.col("well_formed") & F.col("event_type").isNotNull() & F.col("command").isNotNull()


def reject_reason() -> Column:
    """Why an event of ``shred_events`` isn't valid."""
    return (
        F.when(~F.col("well_formed"), "not an event document")
        .when(F.col("event_type").isNull(), "no event type")
        .otherwise("no command")
    )

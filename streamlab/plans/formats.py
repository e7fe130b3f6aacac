"""Record layouts of the landed line tables.

Each layout is the positional, comma-separated record a job expects.  The
checks of :func:`streamlab.operators.records.parse_lines` run in the order of
the fields, so the error of a bad line names its first bad field.
"""

from __future__ import annotations

from streamlab.operators.records import Field, LineFormat

# Purchases: user_id,spend,time_ms
SPEND = LineFormat((Field("user_id", 0, "int"), Field("spend", 1, "double"), Field("time_ms", 2, "long")), min_fields=3)
# Purchases without their event time, for processing-time jobs.
SPEND_AMOUNT = LineFormat((Field("user_id", 0, "int"), Field("spend", 1, "double")), min_fields=2)
# API calls: interface_id,latency_ms,time_ms
REQUEST = LineFormat(
    (Field("interface_id", 0), Field("latency_ms", 1, "int"), Field("time_ms", 2, "long")), min_fields=3
)
# Tracking hits: terminal,url,time_ms
TRACK = LineFormat((Field("terminal", 0), Field("url", 1), Field("time_ms", 2, "long")), min_fields=3)
# Profile updates: name,age,gender,height; every field loses control characters at both ends.
PERSON = LineFormat(
    (Field("name", 0), Field("age", 1, "int"), Field("gender", 2), Field("height", 3, "float")),
    min_fields=4,
    trim="control",
)
# Integer samples: key,value
PAIR = LineFormat((Field("key", 0, "int"), Field("value", 1, "int")), min_fields=2)
# Device readings: key,item,time_ms
KEYED = LineFormat((Field("key", 0), Field("item", 1), Field("time_ms", 2, "long")), min_fields=3)

# Landed table name -> the layout its parse job checks.
TABLE_FORMATS = {
    "spend_lines": SPEND,
    "request_lines": REQUEST,
    "track_lines": TRACK,
    "person_lines": PERSON,
    "pair_lines": PAIR,
    "keyed_lines": KEYED,
}

"""Expressions over activity-log columns: time parsing, action codes, tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local time as written by the activity logs: month first, 24-hour clock.
EVENT_TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"
# The same layout as a whole-string pattern, so that near misses (single
# digits, doubled spaces, trailing text) never reach the parser.
EVENT_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

# Action codes. Device and logon rows carry an activity word; the other
# logs give every row of the log one code.
ACTIVITY_WORD_CODES = {
    "device": {"Connect": 1, "Disconnect": 2},
    "logon": {"Logon": 6, "Logoff": 7},
}
SOURCE_CODES = {"email": 3, "file": 4, "http": 5}

# Tokens combine code and hour: code * 24 + hour, so 24..191 with 0 free for padding.
HOURS_PER_DAY = 24


def event_time(date: Column) -> Column:
    """Strictly parsed timestamp (UTC), or NULL when the text is not a real
    ``MM/dd/yyyy HH:mm:ss`` time. Independent of the session time zone."""
    d = date
    ok = d.rlike(EVENT_TIME_SHAPE)
    ts = F.try_make_timestamp(
        d.substr(7, 4).cast("int"), d.substr(1, 2).cast("int"), d.substr(4, 2).cast("int"),
        d.substr(12, 2).cast("int"), d.substr(15, 2).cast("int"), d.substr(18, 2).cast("int"),
        F.lit("UTC"))
    return F.when(ok, ts)


def event_day(date: Column, ts: Column) -> Column:
    """Calendar day of a valid event time, read from the text (no zone shift)."""
    d = date
    return F.when(ts.isNotNull(), F.make_date(d.substr(7, 4).cast("int"),
                                              d.substr(1, 2).cast("int"),
                                              d.substr(4, 2).cast("int")))


def event_hour(date: Column, ts: Column) -> Column:
    """Hour 0-23 of a valid event time."""
    return F.when(ts.isNotNull(), date.substr(12, 2).cast("int"))


def action_code(source: Column, activity: Column) -> Column:
    """Action code of an event of any log kind, as one CASE over kind and word:
    device and logon words are recoded (exact match), every email, file and
    http event gets its log's code; NULL for an unknown word or kind."""
    expr = None
    for kind, words in ACTIVITY_WORD_CODES.items():
        for word, code in words.items():
            cond = (source == F.lit(kind)) & (activity == F.lit(word))
            expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    for kind, code in SOURCE_CODES.items():
        expr = expr.when(source == F.lit(kind), F.lit(code))
    return expr.cast("int")


def action_hour_token(code: Column, hour: Column) -> Column:
    """``code * 24 + hour``; NULL when either is NULL."""
    return (code * F.lit(HOURS_PER_DAY) + hour).cast("int")

"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a whole number: an optional sign followed by digits only.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# Text of a decimal number such as 12.5, -3 or .5.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A lap time: minutes, colon, two-digit seconds, dot, three-digit milliseconds.
LAP_TIME = r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(forename="forename", surname="surname") -> Column:
    """Forename, one space, surname; NULL when either part is NULL."""
    return F.concat(_col(forename), F.lit(" "), _col(surname))


def race_timestamp(race_date="race_date", start_time="start_time") -> Column:
    """Start of a race as an instant in UTC.

    The date and time texts are joined by one space and read as
    ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone is. A NULL
    time, the literal ``\\N`` or any text that does not parse gives NULL.
    """
    text = F.concat(_col(race_date), F.lit(" "), _col(start_time), F.lit("+00:00"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def whole_number(text="points") -> Column:
    """Integer value of a text that is a whole number, else NULL (12.5 gives NULL)."""
    c = _col(text)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("int"))


def decimal_value(text="points") -> Column:
    """The text read as a decimal number, NULL if it is not one."""
    c = _col(text)
    return F.when(F.trim(c).rlike(DECIMAL_NUMBER), F.trim(c).try_cast("double"))


def is_lap_time(text) -> Column:
    """TRUE when the text is a lap time ``m:ss.SSS``; FALSE otherwise (NULL included)."""
    return F.coalesce(_col(text).rlike(LAP_TIME), F.lit(False))


def lap_time_ms(text) -> Column:
    """Milliseconds of a lap time text ``m:ss.SSS`` (m x 60000 + ss x 1000 + SSS), else NULL."""
    c = _col(text)
    minutes = F.regexp_extract(c, LAP_TIME, 1).try_cast("bigint")
    seconds = F.regexp_extract(c, LAP_TIME, 2).try_cast("bigint")
    millis = F.regexp_extract(c, LAP_TIME, 3).try_cast("bigint")
    return F.when(is_lap_time(c), minutes * 60000 + seconds * 1000 + millis)


def position_score(position="position", cutoff: int = 10) -> Column:
    """Score of a finish: ``cutoff + 1 - position`` (10 for a win, 1 for tenth)."""
    return (F.lit(cutoff + 1) - _col(position)).cast("int")


def win_flag(position="position") -> Column:
    """TRUE for first place, otherwise NULL (so ``count`` counts wins)."""
    return F.when(_col(position) == 1, F.lit(True))


def audit_time(now: dt.datetime | None = None) -> Column:
    """The run time: a fixed instant when given, else the query start time."""
    if now is None:
        return F.current_timestamp()
    return F.lit(as_utc(now)).cast("timestamp")


def as_utc(now: dt.datetime) -> dt.datetime:
    """A timezone-aware datetime; naive values are taken as UTC."""
    if now.tzinfo is None:
        return now.replace(tzinfo=dt.timezone.utc)
    return now


def clock() -> dt.datetime:
    """The time now, read once for all rows that a run stamps."""
    return dt.datetime.now(dt.timezone.utc)


def add_lineage(df, data_source: str, file_date: str, now: dt.datetime | None = None):
    """Stamp ``data_source``, ``file_date`` and ``ingestion_time`` on every row."""
    return df.withColumns(
        {
            "data_source": F.lit(data_source).cast("string"),
            "file_date": F.lit(file_date).cast("string"),
            "ingestion_time": audit_time(now),
        }
    )


def delivery_instant(file_date="file_date") -> Column:
    """Midnight UTC of a ``yyyy-MM-dd`` delivery date, as a timestamp column."""
    text = F.concat(_col(file_date), F.lit(" 00:00:00+00:00"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def run_time(now: dt.datetime | None, file_date="file_date") -> Column:
    """Run time of a delivery's load: ``now`` when fixed, else the delivery's midnight UTC."""
    if now is None:
        return delivery_instant(file_date)
    return audit_time(now)

"""Time parsing and labelling.

Every function here formats or parses in the session time zone; jobs pin the
session to UTC (see :func:`shoplog.session.use_utc`) so labels do not move with
the machine's zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of a log line's timestamp and of the report's hour label.
LOG_TIME_PATTERN = "yyyy/MM/dd HH:mm:ss"
HOUR_LABEL_PATTERN = "yyyy/MM/dd HH"
HOUR_KEY_PATTERN = "yyyyMMddHH"
SECOND_KEY_PATTERN = "yyyyMMddHHmmss"

# A log time is exactly four digits, '/', two digits, '/', two digits, a space and
# two-digit hour, minute and second.
_LOG_TIME_SHAPE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_log_time(line: Column) -> Column:
    """The first 19 characters of a log line as a timestamp, NULL unless they
    form a valid calendar date and time.  Later characters never matter."""
    head = F.substring(line, 1, 19)
    return F.when(
        head.rlike(_LOG_TIME_SHAPE),
        F.try_to_timestamp(head, F.lit(LOG_TIME_PATTERN)),
    )


def hour_label(ts: Column) -> Column:
    """'yyyy/MM/dd HH' label of a timestamp; it sorts chronologically."""
    return F.date_format(ts, HOUR_LABEL_PATTERN)


def hour_key(ts: Column) -> Column:
    """'yyyyMMddHH' key of a timestamp, used for hour partitions and folders."""
    return F.date_format(ts, HOUR_KEY_PATTERN)


def second_file_name(ts: Column) -> Column:
    """Per-second log file name 'yyyyMMddHHmmss.txt' of a timestamp."""
    return F.concat(F.date_format(ts, SECOND_KEY_PATTERN), F.lit(".txt"))


def hour_key_of_label(hour: Column) -> Column:
    """'yyyy/MM/dd HH' label to the 'yyyyMMddHH' key, by dropping '/' and ' '."""
    return F.translate(hour, "/ ", "")


def date_of_label(hour: Column) -> Column:
    """Calendar date of an hour label (its first ten characters)."""
    head = F.substring(hour, 1, 10)
    return F.when(
        head.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"),
        F.try_to_date(head, "yyyy/MM/dd"),
    )


def date_from_file_name(name: Column) -> Column:
    """Date held in the first eight characters of a file name ('yyyyMMdd'),
    NULL when they are not a valid calendar date."""
    head = F.substring(name, 1, 8)
    return F.when(head.rlike(r"^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))

"""Column expressions for the event-hour text of the behaviour log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd H' or 'yyyy-MM-dd HH', surrounded by optional white space
HOUR_TEXT_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2}) (\d{1,2})\s*$"


def parse_event_hour(text: Column) -> Column:
    """The event hour as a timestamp, or null when the text is not a real date and hour 0-23.

    The date must exist (no 30 February) and the hour lie in 0-23; the strict
    parser returns null otherwise, so bad text never fails the job.
    """
    day = F.regexp_extract(text, HOUR_TEXT_PATTERN, 1)
    hour = F.regexp_extract(text, HOUR_TEXT_PATTERN, 2)
    return F.try_to_timestamp(F.concat(day, F.lit(" "), F.lpad(hour, 2, "0")), F.lit("yyyy-MM-dd HH"))


def hour_text(ts: Column) -> Column:
    """The normalized 'yyyy-MM-dd HH' text of an event hour."""
    return F.date_format(ts, "yyyy-MM-dd HH")

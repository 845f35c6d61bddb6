"""Column expressions that parse combined-format access log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ip, ident, user, [time], "request", status, bytes, "referrer", "agent"; anything may follow
ACCESS_LOG_PATTERN = r'^([0-9.]+) (\S+) (\S+) \[([^\]]*)\] "(.*?)" ([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"'
ACCESS_LOG_FIELDS = ["ip", "ident", "user", "time", "request", "status", "bytes", "referrer", "agent"]
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def parse_access_log(line: Column) -> list[Column]:
    """Typed fields of an access log line, all null when the line does not parse.

    The user keeps its quotes; time becomes a UTC timestamp; a '-' byte
    count becomes null.
    """
    ok = F.coalesce(line.rlike(ACCESS_LOG_PATTERN), F.lit(False))

    def field(i: int) -> Column:
        return F.when(ok, F.regexp_extract(line, ACCESS_LOG_PATTERN, i))

    cols = [ok.alias("parsed")]
    for i, name in enumerate(ACCESS_LOG_FIELDS, start=1):
        c = field(i)
        if name == "time":
            c = F.try_to_timestamp(c, F.lit(LOG_TIME_FORMAT))
        elif name == "status":
            c = c.cast("int")
        elif name == "bytes":
            c = F.when(c != "-", c).try_cast("bigint")
        cols.append(c.alias(name))
    return cols

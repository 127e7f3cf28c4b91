"""Timestamp parsing and truncation that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' with an optional 1-6 digit fraction; or 'T' for the space with
# an optional trailing 'Z'. Anything else (spaces around, other layouts) is rejected.
EVENT_TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
    r"|T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?Z?)\z"
)


def parse_event_time(text: Column) -> Column:
    """Parse event time text as UTC; malformed or impossible values give null."""
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    seconds = F.rtrim(F.substring(text, 18, 10), F.lit("Z")).try_cast("decimal(8,6)")
    ts = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                              seconds, F.lit("UTC"))
    # make_timestamp rolls second 60 into the next minute; a clock never shows it
    return F.when(text.rlike(EVENT_TIME_PATTERN) & (seconds < 60), ts)


MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
ACCESS_TIME_PATTERN = (r"\A[0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
                       r"(?::[0-9]{2}){3} [+-][0-9]{4}\z")


def parse_access_time(text: Column) -> Column:
    """Parse access-log time such as ``09/Jul/2023:14:58:59 -0700``; else null."""
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    month = ((F.position(F.substring(text, 4, 3), F.lit(MONTHS)) + 2) / 3).cast("int")
    local = F.try_make_timestamp(part(8, 4), month, part(1, 2), part(13, 2), part(16, 2),
                                 part(19, 2).cast("decimal(8,6)"), F.lit("UTC"))
    offset = (part(23, 2) * 60 + part(25, 2)) * F.when(F.substring(text, 22, 1) == "-", -60).otherwise(60)
    utc = F.timestamp_micros(F.unix_micros(local) - offset * F.lit(1_000_000).cast("long"))
    return F.when(text.rlike(ACCESS_TIME_PATTERN) & (part(19, 2) < 60), utc)


def trunc_seconds(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)

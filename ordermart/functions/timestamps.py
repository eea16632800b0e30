"""Order timestamp text to a UTC instant.

Accepted forms, after stripping outer whitespace:

* with ``T``: ``YYYY-MM-DDTHH:MM``, optional ``:SS``, optional fraction after the
  seconds (digits past microseconds are dropped), optional ``Z``, ``+HH:MM`` or
  ``+HHMM`` (either sign);
* without ``T``: ``YYYY-M-D H:M:S`` with one- or two-digit fields.

The date and time must exist. Text with ``Z`` or an offset is read at that offset;
other text is local time in a source zone (in a daylight-saving gap or overlap, the
offset from before the change applies). Spark's own timestamp cast is too lenient for
this (it accepts ``2025`` or ``T09:15:32``), so a pattern checks the shape first.

The parse runs as short projections with few columns between them. The JVM compiles only
methods of up to 8000 bytes, and Spark makes one of a whole row's parse; a longer one runs
several times slower.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import strip_outer

DEFAULT_SOURCE_TZ = "Asia/Kolkata"

_SHAPE = (
    r"^\d{4}-(?:\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?"
    r"|\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})$"
)


def zone_text(stripped: Column) -> Column:
    """What a text of either shape says of its zone: ``Z``, the offset or ''."""
    return (
        F.when(F.endswith(stripped, F.lit("Z")), F.lit("Z"))
        .when(F.substring(stripped, -6, 1).isin("+", "-"), F.right(stripped, F.lit(6)))
        .when(F.substring(stripped, -5, 1).isin("+", "-"), F.right(stripped, F.lit(5)))
        .otherwise(F.lit(""))
    )


def with_parsed_timestamp(
    df: DataFrame, raw: str, out: str = "order_date_time", offset_out: str | None = "has_offset",
    source_tz: str = DEFAULT_SOURCE_TZ,
) -> DataFrame:
    """Add ``out`` (UTC instant, NULL on failure) and ``offset_out`` parsed from ``raw``.

    The text without its zone is cast as a time of UTC. Then the offset is taken off, or
    the time is moved from ``source_tz`` if the text had no zone. (A zone's name in the text would be looked up
    for every row.)
    """
    text, zone = F.col("_ts_text"), F.col("_ts_zone")
    clock = F.left(text, F.length(text) - F.length(zone))
    no_seconds = (F.length(clock) == 16) & (F.substring(text, 11, 1) == "T")
    seconds = F.when(no_seconds, F.lit(":00")).otherwise(F.lit(""))
    # A try_cast that fails raises and catches an error, so only offsets are cast.
    hhmm = F.when(F.length(zone) > 1, F.replace(zone, F.lit(":"), F.lit("")).try_cast("int")).otherwise(F.lit(0))
    staged = (
        df.withColumn("_ts_text", strip_outer(F.col(raw)))
        .withColumn("_ts_text", F.when(text.rlike(_SHAPE), text))
        .withColumn("_ts_zone", zone_text(text))
        .withColumns({"_ts_local": F.concat(clock, seconds, F.lit("Z")).try_cast("timestamp"), "_ts_hhmm": hhmm})
        .withColumn("_ts_minutes", (F.col("_ts_hhmm") / 100).cast("int") * 60 + F.col("_ts_hhmm") % 100)
    )
    minutes = F.col("_ts_minutes")
    shifted = F.timestamp_micros(F.unix_micros("_ts_local") - minutes.cast("long") * F.lit(60000000))
    instant = F.when(zone == "", F.to_utc_timestamp("_ts_local", source_tz)).otherwise(shifted)
    cols = {out: F.when(F.abs(minutes) < 1440, instant)}
    if offset_out:
        cols[offset_out] = F.when(F.col("_ts_local").isNotNull() & (F.abs(minutes) < 1440), zone != "")
    return staged.withColumns(cols).drop(*[c for c in staged.columns if c.startswith("_ts_")])

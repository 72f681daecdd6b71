"""Clock and calendar helpers that do not depend on the session time zone.

Instants (``TimestampType``) and wall-clock times (``TimestampNTZType``) are kept
apart. Conversions go through epoch microseconds, so ``year``/``month``/``HH:mm:ss``
of a UTC instant are the UTC ones whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from planktide.functions.text import col_of

_EPOCH = "1970-01-01 00:00:00"


def _epoch_ntz() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def wall_micros(wall: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, both read on the same clock.

    Built from the date and time parts: ``timestamp_diff`` would read both in the session's
    zone and be an hour off across its clock changes.
    """
    w = col_of(wall)
    seconds = F.hour(w) * 3600 + F.minute(w) * 60
    day = F.datediff(w.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return (day * 86_400 + seconds) * 1_000_000 + (F.extract(F.lit("SECOND"), w) * 1_000_000).cast("long")


def utc_wall(instant: Column | str) -> Column:
    """UTC wall-clock time (timestamp_ntz) of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(instant)), _epoch_ntz())


def instant_from_utc_wall(wall: Column | str) -> Column:
    """Instant (timestamp) whose UTC wall-clock time is ``wall``."""
    return F.timestamp_micros(wall_micros(wall))


def day_start(wall: Column | str) -> Column:
    """Midnight of the wall-clock day, as timestamp_ntz."""
    return col_of(wall).cast("date").cast("timestamp_ntz")


def floor_minute(wall: Column | str) -> Column:
    """Wall-clock time truncated to the whole minute, as timestamp_ntz."""
    micros = wall_micros(wall)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(60_000_000)), _epoch_ntz())


def date_parts(wall: Column | str) -> dict[str, Column]:
    """``Year``, ``Month``, ``Day`` and ``Time_24hr`` (HH:mm:ss) of a wall-clock time."""
    w = col_of(wall)
    return {
        "Year": F.year(w),
        "Month": F.month(w),
        "Day": F.dayofmonth(w),
        "Time_24hr": F.date_format(w, "HH:mm:ss"),
    }


def nautical_zone(longitude: Column | str) -> Column:
    """IANA name of the nautical time zone of a longitude.

    n = floor(lon / 15 + 0.5); ``Etc/GMT-n`` for n > 0 (the sign is inverted in the
    IANA names, so ``Etc/GMT-10`` is UTC+10), ``Etc/GMT+|n|`` for n < 0, ``Etc/GMT`` for 0.
    """
    n = F.floor(col_of(longitude) / 15 + 0.5).cast("int")
    return (
        F.when(n > 0, F.concat(F.lit("Etc/GMT-"), n.cast("string")))
        .when(n < 0, F.concat(F.lit("Etc/GMT+"), (-n).cast("string")))
        .when(n == 0, F.lit("Etc/GMT"))
    )


def _to_utc_wall(local: Column, tz: Column) -> Column:
    return F.convert_timezone(tz, F.lit("UTC"), local)


def _to_local_wall(utc: Column, tz: Column) -> Column:
    return F.convert_timezone(F.lit("UTC"), tz, utc)


def local_to_utc_parts(local: Column | str, tz: Column | str) -> tuple[Column, Column]:
    """Read a local clock time in a per-row zone; return (UTC wall time, clock case).

    clock case is ``skipped`` when the local time does not occur (a forward change;
    the result is the instant of the change), ``repeated`` when it occurs twice (a
    backward change; the result is the later instant), otherwise ``normal``.

    Spark's own conversion shifts a skipped time forward by the gap and picks the
    earlier of two repeated instants, so both cases are corrected here:

    * skipped: the change lies in ``[u - gap, u]``; it is the first whole minute in
      that span whose local time is at least the requested one.
    * repeated: converting ``local + 3h`` and stepping back 3 hours gives the instant
      on the later offset; it is used when it maps back to the same local time.
    """
    lo, z = col_of(local), col_of(tz)
    u = _to_utc_wall(lo, z)
    back = _to_local_wall(u, z)
    gap = back - lo
    span = F.sequence(floor_minute(u - gap), u, F.expr("INTERVAL 1 MINUTE"))
    change = F.array_min(F.filter(span, lambda m: _to_local_wall(m, z) >= lo))
    later = _to_utc_wall(lo + F.expr("INTERVAL 3 HOURS"), z) - F.expr("INTERVAL 3 HOURS")
    is_skipped = back != lo
    is_repeated = (later != u) & (_to_local_wall(later, z) == lo)
    utc = F.when(is_skipped, change).when(is_repeated, later).otherwise(u)
    case = F.when(is_skipped, F.lit("skipped")).when(is_repeated, F.lit("repeated")).otherwise(F.lit("normal"))
    utc = F.when(lo.isNotNull() & z.isNotNull(), utc)
    case = F.when(lo.isNotNull() & z.isNotNull(), case)
    return utc, case


def local_to_utc(local: Column | str, tz: Column | str) -> Column:
    """UTC instant (timestamp) of a local clock time read in a per-row zone (see above)."""
    utc, _ = local_to_utc_parts(local, tz)
    return instant_from_utc_wall(utc)

"""Date and time expressions.

Raw dates arrive as ISO ``yyyy-MM-dd`` text, as ``dd/MM/yyyy`` text or as Unix
epoch seconds.  Everything here is arithmetic on dates and epoch seconds, so the
result does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO, DMY, EPOCH, INVALID = "ISO", "DMY", "EPOCH", "INVALID"

_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DMY_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_EPOCH_SHAPE = r"^-?[0-9]+\z"
_TIME_SHAPE = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Epoch seconds outside the years 0001..9999 keep their form but give no date.
_EPOCH_MIN, _EPOCH_MAX = -62135596800, 253402300799


def iso_date(raw: Column) -> Column:
    """The date when the trimmed text is a valid ISO date, else null."""
    t = F.trim(raw)
    return F.when(t.rlike(_ISO_SHAPE), F.try_to_date(t, "yyyy-MM-dd"))


def _dmy_date(t: Column) -> Column:
    return F.when(t.rlike(_DMY_SHAPE), F.try_to_date(t, "dd/MM/yyyy"))


def _epoch_date(t: Column) -> Column:
    secs = F.when(t.rlike(_EPOCH_SHAPE), t.try_cast("long"))
    ok = secs.between(_EPOCH_MIN, _EPOCH_MAX)
    return F.when(ok, F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int")))


def date_form(raw: Column) -> Column:
    """Name the form of a raw date: ISO, DMY, EPOCH or INVALID (null stays null)."""
    t = F.trim(raw)
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(iso_date(t).isNotNull(), F.lit(ISO))
        .when(_dmy_date(t).isNotNull(), F.lit(DMY))
        .when(t.rlike(_EPOCH_SHAPE), F.lit(EPOCH))
        .otherwise(F.lit(INVALID))
    )


ISO_FORMAT, DMY_FORMAT, EPOCH_FORMAT = "yyyy-MM-dd", "dd/MM/yyyy", "epoch_seconds"
ALL_FORMATS = (ISO_FORMAT, DMY_FORMAT, EPOCH_FORMAT)


def parse_date(raw: Column, formats=None) -> Column:
    """Parse ISO, day/month/year or epoch-second text into a date; null when none fits.

    ``formats`` limits the accepted forms (names as in the rule set's ``formats``
    parameter: ``yyyy-MM-dd``, ``dd/MM/yyyy``, ``epoch_seconds``).
    """
    t = F.trim(raw)
    accepted = set(formats or ALL_FORMATS)
    parts = []
    if ISO_FORMAT in accepted:
        parts.append(iso_date(t))
    if DMY_FORMAT in accepted:
        parts.append(_dmy_date(t))
    if EPOCH_FORMAT in accepted:
        parts.append(_epoch_date(t))
    return F.coalesce(*parts) if parts else F.lit(None).cast("date")


def combine_timestamp(date: Column, time_text: Column) -> Column:
    """That date at the HH:MM:SS time of day, UTC; a null time gives midnight.

    A malformed time or a null date gives null.
    """
    t = F.trim(time_text)
    secs_of_day = (
        F.substring(t, 1, 2).cast("long") * 3600
        + F.substring(t, 4, 2).cast("long") * 60
        + F.substring(t, 7, 2).cast("long")
    )
    day_secs = F.unix_date(date).cast("long") * 86400
    return (
        F.when(date.isNull(), F.lit(None).cast("timestamp"))
        .when(time_text.isNull(), F.timestamp_seconds(day_secs))
        .when(t.rlike(_TIME_SHAPE), F.timestamp_seconds(day_secs + secs_of_day))
    )


def timestamp_literal(ts: _dt.datetime) -> Column:
    """A timestamp literal for an aware (or UTC-naive) datetime, independent of the session zone."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (ts - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def date_literal(d: _dt.date) -> Column:
    return F.lit(d)


def age_calendar(dob: Column, as_of: _dt.date) -> Column:
    """Completed calendar years from dob to as_of; a birthday on as_of counts."""
    before_birthday = (F.lit(as_of.month) < F.month(dob)) | (
        (F.lit(as_of.month) == F.month(dob)) & (F.lit(as_of.day) < F.dayofmonth(dob))
    )
    return (F.lit(as_of.year) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("long")


def age_band_calendar(age: Column) -> Column:
    """Age band of the wide profile: UNKNOWN, UNDER_18, 18_24 ... 65_PLUS."""
    return (
        F.when(age.isNull(), "UNKNOWN")
        .when(age < 18, "UNDER_18")
        .when(age < 25, "18_24")
        .when(age < 35, "25_34")
        .when(age < 45, "35_44")
        .when(age < 55, "45_54")
        .when(age < 65, "55_64")
        .otherwise("65_PLUS")
    )


def age_days(dob: Column, as_of: _dt.date) -> Column:
    """Age as whole 365.25-day years from dob to as_of."""
    return F.floor(F.datediff(F.lit(as_of), dob) / F.lit(365.25)).cast("long")


def age_band_contract(age: Column) -> Column:
    """Age band of the published Gold rule; null under 18 or unknown."""
    return (
        F.when(age >= 65, "65+")
        .when(age >= 56, "56-65")
        .when(age >= 46, "46-55")
        .when(age >= 36, "36-45")
        .when(age >= 26, "26-35")
        .when(age >= 18, "18-25")
    )

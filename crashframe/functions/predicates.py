"""Predicates and scalar expressions used across the crash jobs.

Everything here builds a JVM-side Column expression, so it stays inside
whole-stage code generation.  Text tests are exact and case-sensitive unless
a function says otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashframe.schema import CONTRIB_FACTOR_COLUMNS, NO_DAMAGE_TEXT, SEVERE_DAMAGE_LEVELS

# Pattern of a valid vehicle identification number: 17 digits or upper-case
# letters, never I, O or Q.
VALID_VIN_PATTERN = r"^[A-HJ-NPR-Z0-9]{17}\z"

# Shape of an integer literal: optional white space, optional sign, digits.
INTEGER_SHAPE = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_contains(columns: Iterable[str | Column], text: str) -> Column:
    """True when any column contains ``text``; null columns never match.

    The result is never null, so it can be negated or counted safely.
    """
    tests = [F.coalesce(_col(c).contains(text), F.lit(False)) for c in columns]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def count_matching(columns: Iterable[str | Column], text: str) -> Column:
    """How many of the columns contain ``text`` (an int from 0 upwards)."""
    parts = [F.coalesce(_col(c).contains(text), F.lit(False)).cast("int") for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out


def mentions_alcohol(columns: Iterable[str] = CONTRIB_FACTOR_COLUMNS) -> Column:
    """A contributing factor mentions ALCOHOL (case-sensitive)."""
    return any_contains(columns, "ALCOHOL")


def is_integer_literal(c: str | Column) -> Column:
    """True when the text is a 32-bit integer literal ('98', ' -7 ', '+12').

    Surrounding white space and one sign are allowed, then digits only; the
    value must fit an int.  This is what Spark's lenient int cast accepts,
    but the shape is tested with a regular expression first, so only
    digit strings are ever converted (a failing cast per row is slow).
    Null input gives false.
    """
    col = _col(c)
    shaped = col.rlike(INTEGER_SHAPE)
    value = F.when(shaped, F.regexp_replace(col, r"\s", "").try_cast("decimal(38,0)"))
    return F.coalesce(shaped & value.between(-2147483648, 2147483647), F.lit(False))


def is_severe_damage(c1: str = "VEH_DMAG_SCL_1_ID", c2: str = "VEH_DMAG_SCL_2_ID") -> Column:
    """Either damage-scale column is level 5, 6 or 7; never null."""
    levels = list(SEVERE_DAMAGE_LEVELS)
    return (F.coalesce(F.col(c1).isin(levels), F.lit(False))
            | F.coalesce(F.col(c2).isin(levels), F.lit(False)))


def is_no_damage(c: str | Column = "DAMAGED_PROPERTY") -> Column:
    """A damages row that records no damaged property: null or exactly NONE."""
    col = _col(c)
    return col.isNull() | F.coalesce(col == F.lit(NO_DAMAGE_TEXT), F.lit(False))


def is_valid_vin(c: str | Column = "VIN") -> Column:
    """A well-formed 17-character VIN; padded, lower-case or null text is not."""
    col = _col(c)
    return F.coalesce(col.rlike(VALID_VIN_PATTERN), F.lit(False))


# Offence categories in the order their rules are tried; the first match wins.
CHARGE_CATEGORIES = ("NONE", "SPEED", "ALCOHOL", "INSURANCE", "LICENSE", "OTHER")


# Characters that count as white space around a value: space, tab, line
# feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def charge_category(c: str | Column = "CHARGE") -> Column:
    """Broad offence category of a charge text, ignoring case and outer spaces."""
    text = F.upper(strip_space(c))
    return (F.when(text.isNull() | text.isin("", "NA", "NO CHARGES"), F.lit("NONE"))
            .when(text.contains("SPEED"), F.lit("SPEED"))
            .when(text.contains("INTOXICATED") | (text == "DWI"), F.lit("ALCOHOL"))
            .when(text.contains("FINANCIAL RESPONSIBILITY") | text.contains("INSURANCE"),
                  F.lit("INSURANCE"))
            .when(text.contains("LICENSE"), F.lit("LICENSE"))
            .otherwise(F.lit("OTHER")))


def utc_date(df_schema_type: str, c: str | Column) -> Column:
    """Calendar date in UTC of a timestamp column, whatever the session time zone.

    A ``timestamp_ntz`` value already is a UTC wall-clock time; a
    ``timestamp`` (an instant) is turned into days since the epoch instead of
    going through the session time zone.
    """
    col = _col(c)
    if df_schema_type == "timestamp_ntz":
        return F.to_date(col)
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def utc_micros(df_schema_type: str, c: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp column, whatever the session time zone."""
    col = _col(c)
    if df_schema_type != "timestamp_ntz":
        return F.unix_micros(col)
    seconds = F.unix_date(F.to_date(col)).cast("bigint") * 86_400 + F.hour(col) * 3600 + F.minute(col) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), col) * 1_000_000).cast("bigint")

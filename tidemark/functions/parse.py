"""Column expressions that parse raw text into typed fields.

Everything here is a built-in Spark expression (``split``, ``regexp_replace``,
``rlike``, ``try_cast``), so parsing runs inside whole-stage codegen and a bad
value yields null (and a reject) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: an optional sign followed by ASCII digits only, to the very end of the text.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Control characters and space, U+0000 to U+0020, stripped by a full trim.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_trim(c) -> Column:
    """Strip U+0000 to U+0020 (spaces, tabs, CR, LF, other controls) from both ends.

    Spark's ``trim`` removes only spaces; this matches the usual trim of
    lines typed into a socket or file.
    """
    return F.regexp_replace(_col(c), _EDGE_CONTROL, "")


def int_text_as(c, type_name: str) -> Column:
    """``c`` as ``bigint`` or ``int`` when it is sign-and-digits text that fits, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def click_line_fields(line) -> Column:
    """Fields of a click line: split on commas if it has one, else on single spaces."""
    line = _col(line)
    return F.when(line.contains(","), F.split(line, ",")).otherwise(F.split(line, " "))


def parse_click_line(line) -> Column:
    """Struct ``(user, url, timestamp)`` of a click line, or null when it does not parse.

    A line parses when it has a third field whose trimmed text is a signed
    integer fitting a ``bigint``; user and url are the trimmed first and second
    fields; later fields are ignored.  (Trailing empty fields never matter: a
    third field that is empty fails the number test.)
    """
    fields = click_line_fields(line)
    ts = int_text_as(full_trim(F.get(fields, 2)), "bigint")
    return F.when(
        ts.isNotNull(),
        F.struct(full_trim(F.get(fields, 0)).alias("user"),
                 full_trim(F.get(fields, 1)).alias("url"),
                 ts.alias("timestamp")))


def parse_sensor_value(value) -> Column:
    """Struct ``(id, ts, vc)`` of a sensor message value ``id,ts,vc``, or null.

    Split on commas without trimming or quote handling.  ``ts`` must be
    sign-and-digits text fitting a ``bigint`` and ``vc`` one fitting an ``int``;
    ``id`` is the first field as written.  Extra fields are ignored; null and
    empty values do not parse.
    """
    fields = F.split(_col(value), ",")
    ts = int_text_as(F.get(fields, 1), "bigint")
    vc = int_text_as(F.get(fields, 2), "int")
    return F.when(
        ts.isNotNull() & vc.isNotNull(),
        F.struct(F.get(fields, 0).alias("id"), ts.alias("ts"), vc.alias("vc")))


def unquote_csv_field(c) -> Column:
    """A CSV field wholly enclosed in double quotes loses the quotes."""
    return F.regexp_replace(_col(c), '(?s)^"(.*)"$', "$1")


def parse_sensor_csv(value) -> Column:
    """Struct ``(id, ts, vc)`` of a CSV record with exactly three fields, or null."""
    fields = F.split(_col(value), ",")
    ts = int_text_as(unquote_csv_field(F.get(fields, 1)), "bigint")
    vc = int_text_as(unquote_csv_field(F.get(fields, 2)), "int")
    return F.when(
        (F.size(fields) == 3) & ts.isNotNull() & vc.isNotNull(),
        F.struct(unquote_csv_field(F.get(fields, 0)).alias("id"), ts.alias("ts"), vc.alias("vc")))

"""Parsing of delivered text into typed values.

Feeds arrive as text with blanks, junk and padding.  These expressions turn
bad text into NULL instead of failing the job, and never depend on the
session's ANSI setting: each one checks the shape with a regular expression
first and then uses a ``try_`` conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction.  Patterns end
# in \z (the very end of the text): Java's $ would also accept a trailing
# line terminator such as U+0085.
DECIMAL_TEXT = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing ASCII white space (space, tab, line feed, vertical tab,
    form feed, carriage return)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(" \t\n\v\f\r"))


def parse_iso_date(col: Column | str) -> Column:
    """YYYY-MM-DD naming a real calendar day becomes a date; anything else NULL."""
    text = strip_space(col)
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))


def parse_truncated_int(col: Column | str) -> Column:
    """A decimal number truncated toward zero to a 32-bit int.

    The integer part is taken as text, so '2.7' gives 2 and '-2.7' gives -2;
    blanks, junk and values outside the int range give NULL.
    """
    text = strip_space(col)
    whole = F.regexp_extract(text, DECIMAL_TEXT, 1)
    return F.when(text.rlike(DECIMAL_TEXT), whole.try_cast("int"))


def parse_decimal(col: Column | str) -> Column:
    """A decimal number as a double; anything else NULL."""
    text = strip_space(col)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))

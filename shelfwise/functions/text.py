"""Text cleaning of raw workbook cells, as JVM-side column expressions.

Workbook cells arrive as raw strings.  Keys are compared after trimming
Unicode white space (Spark's ``trim`` only removes the ASCII space, so tabs
and no-break spaces would survive it), and quantities are read only when
they are plain decimal numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, line
# tabulation, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits and/or a point followed by
# digits, optional exponent.  '5', '-2', '12.0', '.5' and '1e3' match;
# '1,5', 'NaN', '1d', 'n/a' and '' do not.
PLAIN_NUMBER = r"^[+-]?([0-9]+|[0-9]*\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Digits with at most one decimal mark, a point or a comma: '5', '1,5' and
# '12.0' match; '-2', '1e3', '1.234,5' and '' do not.
COUNTED_NUMBER = r"^([0-9]+[.,]?[0-9]*|[.,][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL.

    ``btrim`` with a character set runs natively in generated code; a
    regular expression would cost several times more per cell.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def normalize_header_name(c: Column | str) -> Column:
    """A header cell as it is matched against required column names."""
    return F.lower(trim_unicode(c))


def is_plain_number(c: Column | str) -> Column:
    """True when the (already trimmed) text is a plain decimal number."""
    return _col(c).rlike(PLAIN_NUMBER)


def quantity(c: Column | str) -> Column:
    """Read a raw quantity cell as a double; anything unreadable becomes 0.

    The cell is trimmed first.  Text that is not a plain decimal number,
    an empty cell and NULL all give 0.0, never NaN, so downstream
    comparisons and ``greatest`` behave.
    """
    t = trim_unicode(c)
    return F.when(is_plain_number(t), t.cast("double")).otherwise(F.lit(0.0))


def counted_quantity(c: Column | str) -> Column:
    """Read a raw quantity cell with either decimal mark; NULL if it can't be read.

    Unlike :func:`quantity` this tells an unreadable cell from a count of 0.
    """
    t = trim_unicode(c)
    return F.when(t.rlike(COUNTED_NUMBER), F.replace(t, F.lit(","), F.lit(".")).cast("double"))


def blank_to_null(c: Column | str) -> Column:
    """NULL for an empty string, the value otherwise."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)

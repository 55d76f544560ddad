"""Number validation for raw text fields.

Every numeric field of the song file arrives as text. A value is *valid* when the text,
trimmed of white space, is a finite decimal number: an optional sign, digits with an
optional fraction (or a bare fraction such as ``.5``), and an optional exponent.
``NaN``, ``Infinity``, ``inf``, ``NA``, ``n/a``, empty text and decimal commas are not
valid; an invalid or missing value becomes SQL ``NULL``.

Spark's own ``try_cast`` accepts ``nan`` and ``inf``, so it gets only what the pattern matched.
The result must be finite, too (an exponent such as ``1e999`` overflows).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number, the only group, with white space around it: sign, integer digits with
# optional fraction, or a bare fraction, then an optional exponent.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"

# Leading or trailing white space.
_EDGE_SPACE = r"^\s+|\s+$"


def trimmed(col: Column | str) -> Column:
    """The text with leading and trailing white space removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def valid_double(col: Column | str) -> Column:
    """Parse a raw text column to ``double``; ``NULL`` unless the text is a valid number.

    The text is matched and cast once, as parsing takes most of the time of reading a large table.
    """
    value = F.regexp_extract(col, NUMBER_PATTERN, 1).try_cast("double")
    infinity = float("inf")
    return F.nullif(F.nullif(value, F.lit(infinity)), F.lit(-infinity))


def is_valid_number(col: Column | str) -> Column:
    """True where :func:`valid_double` gives a value."""
    return valid_double(col).isNotNull()

"""Text cleaning and lenient number parsing for hand-typed and API-supplied values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping text: the characters for which
# Python's str.isspace() is true (ASCII controls 09-0D and 1C-1F, space, NEL, no-break
# space, Ogham space mark, the U+2000..U+200A spaces, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space).
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A plain decimal number: optional sign, digits with an optional point (or a leading
# point as in '.96'), optional exponent. Anything else ('1d', 'NaN', 'inf', '{}') is junk.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def clean_text(c: Column) -> Column:
    """NULL becomes ``''``; then leading and trailing Unicode white space is removed."""
    return strip_ws(F.coalesce(c.cast("string"), F.lit("")))


def lenient_number(c: Column) -> Column:
    """Text (or a number) to double. Blank, placeholder or junk text gives NULL.

    The text is stripped of Unicode white space and must then be a plain decimal
    number; Spark's own cast would also accept forms such as ``'1d'`` or ``'Infinity'``.
    """
    core = DECIMAL_PATTERN[1:-1]
    m = F.regexp_extract(c.cast("string"), f"^{WHITESPACE_CLASS}*({core}){WHITESPACE_CLASS}*$", 1)
    return m.try_cast("double")  # no match gives '', which is no number


def unit_short(c: Column) -> Column:
    """The piece after the first ``/`` (up to any second ``/``), stripped, dots removed.

    ``'THB/ kg.'`` gives ``'kg'``, ``'a/b/c'`` gives ``'b'``; text without ``/`` gives NULL.
    """
    piece = F.get(F.split(c, "/"), 1)
    return F.when(F.instr(c, "/") > 0, F.replace(strip_ws(piece), F.lit("."), F.lit("")))

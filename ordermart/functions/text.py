"""Whitespace, blank and masking rules for text fields.

"Whitespace" is every character Python's ``str.isspace`` accepts: Unicode White_Space
(tab, newline, no-break space, ideographic space, ...) plus the ASCII separators
U+001C..U+001F. Stripping uses ``btrim`` and removal uses ``translate`` over that fixed
set. ``btrim`` compares each character with the whole set, so texts that plainly have nothing
to strip skip it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters: tab, line feed, vertical tab, form feed, carriage return,
# U+001C..U+001F, space, U+0085, no-break space, U+1680, U+2000..U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


# One line of text that begins and ends with a visible ASCII character.
_NOTHING_TO_STRIP = r"^[!-~](?:.*[!-~])?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c) -> Column:
    """Remove leading and trailing whitespace; NULL stays NULL."""
    text = _col(c)
    return F.when(text.rlike(_NOTHING_TO_STRIP), text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def clean_text(c) -> Column:
    """NULL becomes '' and outer whitespace is stripped."""
    return strip_outer(F.coalesce(_col(c), F.lit("")))


def remove_all_whitespace(c) -> Column:
    """NULL becomes '' and every whitespace character is removed (customer mobiles)."""
    return F.translate(F.coalesce(_col(c), F.lit("")), WHITESPACE, "")


def order_mobile(c) -> Column:
    """Order-feed mobile rule: NULL becomes '', every U+0020 space is removed, then the
    ends are stripped. Tabs inside the number stay, unlike the customer rule."""
    return strip_outer(F.replace(F.coalesce(_col(c), F.lit("")), F.lit(" "), F.lit("")))


def blank_to_null(c) -> Column:
    """'' becomes NULL; any other text (including 'NA' and 'null') stays."""
    return F.nullif(_col(c), F.lit(""))


def mask_mobile(c) -> Column:
    """Show only the last four characters; every earlier character becomes 'X'.

    Values of at most four characters stay as they are, and NULL becomes ''. Lengths
    count Unicode code points, so the masked value keeps the original length.
    """
    m = F.coalesce(_col(c), F.lit(""))
    return F.when(F.length(m) <= 4, m).otherwise(F.lpad(F.right(m, F.lit(4)), F.length(m), "X"))


# The same whitespace set as an RE2 character class, for SQL run outside Spark (tests).
DUCKDB_WHITESPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

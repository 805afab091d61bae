"""Keys: listener ids, duration buckets and the stable play id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelake.functions.text import trim_spaces

_DECIMAL = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int32_text(c) -> Column:
    """True when the text, outer spaces removed, is a decimal 32-bit integer.

    Leading zeros and a sign are allowed; fractions, other white space and
    values outside the int range are not.  NULL input gives NULL.
    """
    t = trim_spaces(c)
    return t.rlike(_DECIMAL) & t.try_cast("int").isNotNull()


def user_id_from_text(c) -> Column:
    """Parse a raw listener id into an int, NULL when it is not one.

    ``try_cast`` alone would also accept tabs and (outside ANSI mode) fractions,
    so the text is first checked against a plain decimal pattern.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("int"))


def round_match_key(c, places: int = 2) -> Column:
    """Round half up to ``places`` decimals: a bucket, not a tolerance."""
    return F.round(_col(c), places)


def surrogate_key(*cols) -> Column:
    """Lower-case hex SHA-256 of the parts as decimal text joined by ``|``.

    NULL parts are skipped, so the key is never NULL and is the same on every
    rebuild of the same input.
    """
    return F.sha2(F.concat_ws("|", *[_col(c).cast("string") for c in cols]), 256)

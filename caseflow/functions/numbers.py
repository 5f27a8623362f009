"""Number parsing and the new-cases-per-post ratio."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Both end in \z: $ would also match before a final line break.
# Trimmed text that lenient reading accepts: sign, digits, optional fraction.
LENIENT_NUMBER = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
# Text that strict reading accepts: sign and digits only.
STRICT_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_integer(text: Column | str) -> Column:
    """Whole number of a CSV cell; junk gives NULL.

    Spaces around the text are ignored. An optional sign, digits and an
    optional ``.digits`` part give the integer part, truncated toward zero
    (``'12.7'`` is 12, ``'-12.7'`` is -12). Anything else (``''``, ``'n/a'``,
    ``'1e3'``, ``'.5'``) and values beyond 64 signed bits give NULL.
    """
    whole = F.regexp_extract(F.trim(_col(text)), LENIENT_NUMBER, 1)
    return whole.try_cast("bigint")


def is_strict_integer(text: Column | str) -> Column:
    """True when text is a sign and digits only and fits in 64 signed bits."""
    c = _col(text)
    return F.coalesce(c.rlike(STRICT_INTEGER) & c.try_cast("bigint").isNotNull(), F.lit(False))


def strict_integer(text: Column | str, what: str = "value") -> Column:
    """BIGINT of strictly written integer text; any other text fails the query.

    A count message that cannot be read must stop the report instead of
    being silently dropped, so this raises at run time.
    """
    c = _col(text)
    return F.when(is_strict_integer(c), c.cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit(f"not a whole number in {what}: "), F.coalesce(c, F.lit("NULL"))))
    ).cast("bigint")


def ratio_cents(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator rounded half away from zero to cents, DECIMAL(36,2).

    Exact integer arithmetic, so no double rounding. 0.00 when either side
    is NULL or the denominator is 0.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    an, ad = F.abs(n), F.abs(d)
    # cents = floor((200|n| + |d|) / 2|d|), with the remainder taken off first
    # so that the decimal division is exact.
    top = an * 200 + ad
    bottom = ad * 2
    cents = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -cents).otherwise(cents)
    value = (signed.cast("decimal(36,0)") * F.lit(Decimal("0.01"))).cast("decimal(36,2)")
    usable = n.isNotNull() & d.isNotNull() & (d != 0)
    return F.when(usable, value).otherwise(F.lit(Decimal("0.00")).cast("decimal(36,2)"))

"""Column expressions shared by every job.

All rules here are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"
PERCENT = "decimal(5,2)"

# Event types of the extract, as the bank spells them.
ENROLLMENT = "Product Enrollment"
INTERACTION = "CRM Interaction"
TRANSACTION = "Transaction"
EVENT_TYPES = (ENROLLMENT, INTERACTION, TRANSACTION)

# \z is the very end of the text; $ would also match before a final line break.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONEY_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Spaces removed from both ends (other whitespace is kept)."""
    return F.trim(col_of(c))


def clean(c: Column | str) -> Column:
    """Trimmed text, with the empty string turned into NULL."""
    return F.nullif(trimmed(c), F.lit(""))


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL or blank after trimming."""
    return clean(c).isNull()


def valid_date(c: Column | str) -> Column:
    """Date from text that is exactly yyyy-MM-dd after trimming and names a real day; else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def invalid_date(c: Column | str) -> Column:
    """Present (not missing) but not a valid date."""
    return ~is_missing(c) & valid_date(c).isNull()


def valid_money(c: Column | str) -> Column:
    """Money from text: optional minus, digits, optional point and digits.

    Rounded half up to two places; values that do not fit decimal(18,2) are NULL.
    """
    t = trimmed(c)
    return F.when(t.rlike(_MONEY_TEXT), t.try_cast(MONEY))


def invalid_money(c: Column | str) -> Column:
    return ~is_missing(c) & valid_money(c).isNull()


def event_kind(c: Column | str = "event_type") -> Column:
    """Canonical event type: trimmed and matched ignoring case; NULL when it is none of the three."""
    key = F.lower(trimmed(c))
    out = F.lit(None).cast("string")
    for name in reversed(EVENT_TYPES):
        out = F.when(key == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out


def date_key(d: Column | str) -> Column:
    """Integer yyyyMMdd key of a date."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k: Column | str) -> Column:
    """Date of an integer yyyyMMdd key; NULL for keys that name no day."""
    return F.try_to_date(F.lpad(col_of(k).cast("string"), 8, "0"), "yyyyMMdd")


def month_of(k: Column | str = "date_key") -> Column:
    """The first day of the month of a date key."""
    return F.trunc(key_to_date(k), "month")


def key_year(k: Column | str) -> Column:
    return (col_of(k) / 10000).cast("int")


def key_month(k: Column | str) -> Column:
    return ((col_of(k) / 100).cast("int") % 100).cast("int")


def month_name(month_number: Column | str) -> Column:
    """Full English month name of a month number 1..12."""
    return F.date_format(F.make_date(F.lit(2000), col_of(month_number), F.lit(1)), "MMMM")


def value_shape(c: Column | str) -> Column:
    """Format shape: every ASCII digit becomes 9, A-Z becomes A, a-z becomes a."""
    src = string.digits + string.ascii_uppercase + string.ascii_lowercase
    dst = "9" * 10 + "A" * 26 + "a" * 26
    return F.translate(col_of(c), src, dst)


def _idiv(a: Column, b: Column) -> Column:
    """Exact floor division of a non-negative whole number by a positive one.

    Decimal division rounds its quotient, so the floor of it can be one off;
    the two corrections make the result exact.
    """
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    q = F.floor(a / b).cast("decimal(38,0)")
    q = F.when(q * b > a, q - 1).otherwise(q)
    return F.when((q + 1) * b <= a, q + 1).otherwise(q).cast("decimal(38,0)")


def percent_half_up(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole for counts, rounded half up to decimal(5,2); NULL when whole is 0."""
    p = col_of(part).cast("decimal(38,0)")
    w = col_of(whole).cast("decimal(38,0)")
    hundredths = _idiv(p * 20000 + w, w * 2)
    return F.when(w > 0, (hundredths / 100).cast(PERCENT))


def ratio_half_up(numerator: Column | str, denominator: Column | str, out_type: str = MONEY) -> Column:
    """Exact numerator / denominator rounded half up to two places (either sign).

    Both operands are whole numbers (cents, counts, or products of them); NULL
    when the denominator is 0 or NULL.
    """
    n = col_of(numerator).cast("decimal(38,0)")
    d = col_of(denominator).cast("decimal(38,0)")
    negative = (n < 0) != (d < 0)
    hundredths = _idiv(F.abs(n) * 200 + F.abs(d), F.abs(d) * 2)
    signed = F.when(negative, -hundredths).otherwise(hundredths)
    return F.when(d != 0, (signed / 100).cast(out_type))


def cents(money: Column | str) -> Column:
    """Money as a whole number of cents (exact)."""
    return (col_of(money) * 100).cast("decimal(38,0)")


def mean_money_half_up(total: Column | str, count: Column | str) -> Column:
    """Mean of money values (total over count) rounded half up to cents, as decimal(18,2)."""
    return ratio_half_up(cents(total), col_of(count) * 100, MONEY)

"""Amount parsing and printing.

Amounts are decimals by default so totals do not depend on how rows are
partitioned; ``price_type="double"`` reproduces floating-point arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,2)"
HOURLY_TOTAL_TYPE = "decimal(28,2)"
RANGE_TOTAL_TYPE = "decimal(38,2)"

# A plain decimal number: optional sign, digits with an optional point (or a
# point and digits), optional exponent.  No spaces, no 'NaN', no 'Infinity'.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# What a double parse accepts beyond that: NaN and signed infinity.
_DOUBLE_SPECIAL = r"^(NaN|-?Infinity)\z"


def parse_amount(text: Column, price_type: str = PRICE_TYPE) -> Column:
    """Text to an amount, NULL unless it is a finite decimal number that fits.

    Decimal types round half-up.  ``double`` also reads 'NaN' and
    'Infinity' and '-Infinity', as a floating-point parse does."""
    if price_type == "double":
        ok = text.rlike(DECIMAL_NUMBER) | text.rlike(_DOUBLE_SPECIAL)
        return F.when(ok, text.try_cast("double"))
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast(price_type))


def two_decimal_label(amount: Column) -> Column:
    """Exactly two decimals, half-up, no thousands separator: 7.5 -> '7.50'.
    Rounding happens in the amount's own decimal type, so no widening cast can
    overflow."""
    return F.round(amount, 2).cast("decimal(38,2)").cast("string")


def python_float_text(amount: Column) -> Column:
    """A two-place decimal printed as Python prints the float: trailing zeros
    removed but one digit kept after the point (12.00 -> '12.0')."""
    text = amount.cast("string")
    stripped = F.regexp_replace(text, r"0+$", "")
    return F.when(
        text.contains("."),
        F.when(stripped.endswith("."), F.concat(stripped, F.lit("0"))).otherwise(stripped),
    ).otherwise(F.concat(text, F.lit(".0")))


def js_number_text(x: Column) -> Column:
    """A double printed as a browser script prints a number: the shortest digits
    that read back to the same double, plain notation from 1e-6 up to but not
    including 1e21, exponent notation ('1e+21', '1.5e-7') outside it.

    An ordinary number needs only the zeros cut off behind its point; its digits are
    taken apart only if ``cast`` prints an exponent."""
    java = x.cast("string")  # shortest-digit repr, 'd.dddE±n' or plain 'd.ddd'
    plain = F.rtrim(F.rtrim(java, F.lit("0")), F.lit("."))  # NaN and infinities stay as they are
    return F.when(x == 0, F.lit("0")).when(java.contains("E"), _from_exponent(java)).otherwise(plain)


def _from_exponent(java: Column) -> Column:
    """'d.dddE±n', a number that is not 0, as a browser script prints it."""
    shape = r"^(-?)([0-9]+)\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(java, shape, 1)
    int_part = F.regexp_extract(java, shape, 2)
    frac = F.regexp_extract(java, shape, 3)
    exp = F.regexp_extract(java, shape, 4).try_cast("int")
    all_digits = F.concat(int_part, frac)
    lead = F.length(all_digits) - F.length(F.ltrim(all_digits, F.lit("0")))  # zeros in front
    digits = F.rtrim(F.ltrim(all_digits, F.lit("0")), F.lit("0"))
    n = F.length(int_part) + exp - lead  # value = 0.<digits> * 10^n
    k = F.length(digits)
    plain_int = F.concat(digits, F.repeat(F.lit("0"), n - k))
    plain_mid = F.concat(F.substr(digits, F.lit(1), n), F.lit("."), F.substr(digits, n + 1))
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -n), digits)
    e = n - 1
    mant = F.when(k > 1, F.concat(F.substring(digits, 1, 1), F.lit("."), F.substr(digits, F.lit(2)))).otherwise(digits)
    sci = F.concat(mant, F.lit("e"), F.when(e >= 0, F.lit("+")).otherwise(F.lit("-")), F.abs(e).cast("string"))
    body = (
        F.when((n >= k) & (n <= 21), plain_int)
        .when((n > 0) & (n <= 21), plain_mid)
        .when((n > -6) & (n <= 0), plain_small)
        .otherwise(sci)
    )
    return F.concat(sign, body)

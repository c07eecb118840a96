"""Floored division and the calculation step built on it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_divmod(x: Column, b: Column) -> Column:
    """``struct(quotient, remainder)`` of floored division of doubles.

    The remainder takes the divisor's sign (a zero remainder too), and the quotient is
    ``(x - remainder) / b`` rounded to the nearest integer, which equals the floor of the exact
    quotient. A NULL operand or a zero divisor of either sign gives NULL; NaN gives NaN. Spark's
    ``%`` truncates like C's ``fmod``, ``pmod`` differs for negative divisors and ``floor(x / b)``
    rounds the inexact quotient, so none of them is used alone.
    """
    m = F.try_mod(x, b)
    sign_differs = (m < F.lit(0.0)) != (b < F.lit(0.0))
    signed_zero = F.lit(0.0) * F.signum(b)
    remainder = (F.when(m == F.lit(0.0), signed_zero)
                 .when(sign_differs, m + b)
                 .otherwise(m))
    quotient = F.rint(F.try_divide(x - remainder, b))
    nan = F.lit(float("nan"))
    undefined = x.isNull() | b.isNull() | (b == F.lit(0.0))
    either_nan = F.isnan(x) | F.isnan(b)
    return F.when(undefined, F.lit(None).cast("struct<quotient:double,remainder:double>")).otherwise(
        F.struct(F.when(either_nan, nan).otherwise(quotient).alias("quotient"),
                 F.when(either_nan, nan).otherwise(remainder).alias("remainder")))


def calc_step(a: Column, b: Column, c: Column, offset: float = 4.0) -> Column:
    """The calculation step: floored quotient and remainder of ``a + offset`` by ``b``, plus ``c``."""
    qr = floor_divmod(a + F.lit(offset), b)
    return F.struct(qr["quotient"].alias("quotient"), qr["remainder"].alias("remainder"),
                    (qr["quotient"] + c).alias("result"))


def exact_sum(value: Column) -> Column:
    """Sum of doubles that does not depend on the order of rows.

    Values are added as decimals and converted to double once. If the group holds a NaN or an infinity,
    which decimals lack, the plain sum gives NaN or infinity.
    """
    finite = F.abs(value.cast("double")) < F.lit(float("inf"))
    return F.when(F.bool_or(~finite), F.sum(value.cast("double"))).otherwise(
        F.sum(F.when(finite, value).cast("decimal(38,10)")).cast("double"))

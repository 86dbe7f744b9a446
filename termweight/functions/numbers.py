"""Number formats of stored score files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_FORMATS = ("fixed16", "shortest")

PLACES = 16
_SCALE = 10 ** PLACES
_MANTISSA_BITS = 52
# Below this a value rounds to zero at 16 places (it is under half a unit).
_TINY = 1e-17


def _decimal_int(value: Column) -> Column:
    return value.cast("decimal(38,0)")


def _power_of_two(k: Column) -> Column:
    """2**k as an exact decimal(38,0), for 0 <= k <= 120."""
    low = F.pow(F.lit(2.0), (k % 60).cast("double")).cast("bigint")
    high = F.when(k >= 60, _decimal_int(F.lit(1 << 60))).otherwise(_decimal_int(F.lit(1)))
    return (_decimal_int(low) * high).cast("decimal(38,0)")


def with_fixed16(df: DataFrame, value: str, out: str) -> DataFrame:
    """``df`` plus ``out``: ``value`` with exactly 16 digits after the point, from the
    double's exact binary value, rounded half to even (0.00836424731643045 prints
    0.0083642473164304).

    The double is split exactly into an integer mantissa ``m`` and a power of
    two, ``|x| = m / 2**k``; then ``m * 10**16 / 2**k`` is rounded half to even
    with exact decimal integers.  Each step is its own projection, so every
    intermediate is computed once.  Values at or above 2**63 / 10**16 are not
    supported (scores never come near).
    """
    dec = "decimal(38,0)"
    x = F.col("_fx")
    staged = df.withColumn("_fx", F.abs(F.col(value)))
    staged = staged.withColumn("_fe", F.floor(F.log2(x)).cast("int"))
    m0 = x * F.pow(F.lit(2.0), (F.lit(_MANTISSA_BITS) - F.col("_fe")).cast("double"))
    staged = staged.withColumn("_fm0", m0)
    # log2 may be off by one next to a power of two; bring m into [2**52, 2**53).
    e = (F.when(F.col("_fm0") >= F.lit(float(2 ** 53)), F.col("_fe") + 1)
         .when(F.col("_fm0") < F.lit(float(2 ** 52)), F.col("_fe") - 1).otherwise(F.col("_fe")))
    staged = staged.withColumn("_fk", F.lit(_MANTISSA_BITS) - e)
    m = (x * F.pow(F.lit(2.0), F.col("_fk").cast("double"))).cast("bigint")
    staged = staged.withColumn("_fn", (_decimal_int(m) * _decimal_int(F.lit(_SCALE))).cast(dec))
    staged = staged.withColumn("_fd", _power_of_two(F.col("_fk")))
    num, den = F.col("_fn"), F.col("_fd")
    staged = staged.withColumn("_fq", (num / den).cast(dec))
    q = F.col("_fq")
    staged = staged.withColumn("_fq", F.when(q * den > num, q - 1).otherwise(q).cast(dec))
    staged = staged.withColumn("_fr", ((num - q * den) * 2).cast(dec))
    rest = F.col("_fr")
    round_up = (rest > den) | ((rest == den) & (q % 2 == 1))
    units = F.when(x < F.lit(_TINY), F.lit(0).cast(dec)).otherwise(
        F.when(round_up, q + 1).otherwise(q)).cast(dec)
    staged = staged.withColumn("_fu", units)
    u = F.col("_fu")
    whole = (u / F.lit(_SCALE)).cast(dec)
    staged = staged.withColumn("_fw", F.when(whole * F.lit(_SCALE) > u, whole - 1).otherwise(whole).cast(dec))
    w = F.col("_fw")
    sign = F.when((F.col(value) < 0) & (u > 0), F.lit("-")).otherwise(F.lit(""))
    text = F.concat(sign, w.cast("string"), F.lit("."),
                    F.lpad((u - w * F.lit(_SCALE)).cast(dec).cast("string"), PLACES, "0"))
    staged = staged.withColumn(out, F.when(F.col(value).isNull(), F.lit(None).cast("string"))
                               .otherwise(text))
    return staged.drop("_fx", "_fe", "_fm0", "_fk", "_fn", "_fd", "_fq", "_fr", "_fu", "_fw")


def shortest(value: Column) -> Column:
    """The shortest decimal that reads back to the same double, in Java's style:
    E notation below 0.001 and from 10 million up (4.176214374265047E-5)."""
    return value.cast("string")


def with_formatted(df: DataFrame, value: str, out: str, number_format: str) -> DataFrame:
    """``df`` plus ``out``: column ``value`` printed in ``number_format``."""
    if number_format == "fixed16":
        return with_fixed16(df, value, out)
    if number_format == "shortest":
        return df.withColumn(out, shortest(F.col(value)))
    raise ValueError(f"unknown number format {number_format!r}; expected one of {NUMBER_FORMATS}")

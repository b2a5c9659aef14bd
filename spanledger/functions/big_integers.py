"""Exact sums of integers that exceed Spark's decimal precision.

Each number is split into 18-digit *limbs*, least significant first. Limbs can have either sign and are summed
independently, with headroom for 10^18 terms. Carries are propagated only when the sum is converted to a string.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enough for a 256-bit integer, which has up to 78 decimal digits.
NUM_LIMBS = 5

_LIMB_DIGITS = 18
_BASE = 10**_LIMB_DIGITS


def to_limbs(digits: Column | str) -> list[Column]:
    """Split an unsigned decimal string into limbs."""
    padded = F.lpad(digits, NUM_LIMBS * _LIMB_DIGITS, "0")
    starts = [1 + index * _LIMB_DIGITS for index in reversed(range(NUM_LIMBS))]
    return [
        F.substring(padded, start, _LIMB_DIGITS).cast("decimal(38,0)")
        for start in starts
    ]


def _propagate_carries(limbs: Column) -> Column:
    """Return the normalized ``digits`` and the final ``carry``, which is negative for a negative number."""

    def merge_limb(acc: Column, limb: Column) -> Column:
        total = limb + acc["carry"]
        remainder = F.pmod(total, F.lit(_BASE))
        digits = F.concat(
            F.lpad(remainder.cast("string"), _LIMB_DIGITS, "0"), acc["digits"]
        )
        return F.struct(
            F.call_function("div", total - remainder, F.lit(_BASE)).alias("carry"),
            digits.alias("digits"),
        )

    return F.aggregate(
        limbs,
        F.struct(F.lit(0), F.lit("")).cast("struct<carry bigint, digits string>"),
        merge_limb,
    )


def from_limbs(limbs: Sequence[Column | str]) -> Column:
    """Convert summed limbs to a decimal string without leading zeros, prefixed with "-" if negative."""
    original = _propagate_carries(F.array(*limbs))
    negated = _propagate_carries(F.array(*map(F.negative, limbs)))

    def format_signed(candidates: Column) -> Column:
        is_negative = candidates[0]["carry"] < 0
        magnitude = F.get(candidates, is_negative.cast("int"))
        digits = F.regexp_replace(
            F.concat(magnitude["carry"].cast("string"), magnitude["digits"]),
            "^0+(?=.)",
            "",
        )
        return F.concat(F.when(is_negative, "-").otherwise(""), digits)

    return F.transform(F.array(F.array(original, negated)), format_signed)[0]

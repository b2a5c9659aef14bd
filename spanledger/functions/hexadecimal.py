"""Column expressions for validating and converting hex-encoded numbers, addresses and 32-byte words."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data quality checks require a hash or address to contain "0x" followed by at least one hex digit, at any position.
HEX_PATTERN = "0[xX][0-9a-fA-F]"

ZERO_ADDRESS = "0x" + "0" * 40

# 9999-12-31 23:59:59 UTC, the last second of Spark's timestamp range.
_MAX_EPOCH_SECONDS = 253_402_300_799

_WIDE_DECIMAL_TYPE = "decimal(38,0)"


def contains_hex(text: Column) -> Column:
    """Check whether the string contains a hex number at any position."""
    return text.rlike(HEX_PATTERN)


def is_hex_bytes(text: Column, *byte_lengths: int) -> Column:
    """Check for ``0x`` followed by whole bytes in lowercase hex, optionally restricted to ``byte_lengths``."""
    length = F.octet_length(text)
    has_valid_length = (
        length.isin([len("0x") + 2 * size for size in byte_lengths])
        if byte_lengths
        else length % 2 == 0
    )
    return has_valid_length & text.rlike(r"\A0x[0-9a-f]*\z")


def is_address(text: Column) -> Column:
    """Check whether the string is exactly a lowercase 20-byte address."""
    return is_hex_bytes(text, 20)


def is_word(text: Column) -> Column:
    """Check whether the string is exactly a lowercase 32-byte word, such as a hash or a topic."""
    return is_hex_bytes(text, 32)


def is_wallet_address(text: Column) -> Column:
    """Check whether the string is a lowercase address of 20 or 32 bytes, as the length varies by chain."""
    return is_hex_bytes(text, 20, 32)


def word_to_address(word: Column) -> Column:
    """Extract the address from the last 20 bytes of a word."""
    return F.concat(F.lit("0x"), F.substring(word, -40, 40))


def _significant_digits(quantity: Column, max_digits: int) -> Column:
    """Extract a ``0x`` quantity's digits without leading zeros; empty if malformed or longer than ``max_digits``."""
    return F.regexp_extract(quantity, rf"\A0x0*([0-9a-fA-F]{{1,{max_digits}}})\z", 1)


def hex_to_integer(quantity: Column, integer_type: str = "bigint") -> Column:
    """Convert a ``0x`` quantity to an integer, or null if it is malformed or overflows."""
    return F.conv(_significant_digits(quantity, 16), 16, 10).try_cast(integer_type)


def hex_to_timestamp(quantity: Column) -> Column:
    """Convert a ``0x`` quantity of epoch seconds to a timestamp, or null if it is malformed or out of range."""
    seconds = hex_to_integer(quantity)
    return F.timestamp_seconds(F.when(seconds <= _MAX_EPOCH_SECONDS, seconds))


def _parse_low_128_bits(hex_digits: Column) -> Column:
    high, low = (
        F.conv(F.substring(hex_digits, start, 16), 16, 10).cast(_WIDE_DECIMAL_TYPE)
        for start in (-32, -16)
    )
    return F.try_add(F.try_multiply(high, F.lit(Decimal(2**64))), low)


def hex_to_decimal(quantity: Column) -> Column:
    """Convert a ``0x`` quantity to ``decimal(38,0)``, or null if it is malformed or exceeds 38 decimal digits."""
    padded = F.replace(quantity, F.lit("0x"), F.lit("0" * 32))
    return F.when(
        quantity.rlike(r"\A0x0*[0-9a-fA-F]{1,32}\z"), _parse_low_128_bits(padded)
    )


def word_to_digits(word: Column) -> Column:
    """Convert a valid word, with or without ``0x``, to the exact decimal string of its unsigned 256-bit value.

    Nearly all amounts fit in Spark's maximum-precision decimal. Larger values are accumulated 32 bits at a time
    into three limbs of 26 decimal digits.
    """
    limb_digits = 26
    limb_base = F.lit(Decimal(10**limb_digits))

    def merge_chunk(limbs: Column, chunk: Column) -> Column:
        low = limbs[2] * 2**32 + F.conv(chunk, 16, 10).cast("bigint")
        middle = limbs[1] * 2**32 + F.call_function("div", low, limb_base)
        high = limbs[0] * 2**32 + F.call_function("div", middle, limb_base)
        return F.array(high, middle % limb_base, low % limb_base)

    def format_limbs(limbs: Column) -> Column:
        padded = F.transform(
            limbs, lambda limb: F.lpad(limb.cast("string"), limb_digits, "0")
        )
        return F.ltrim(F.array_join(padded, ""), F.lit("0"))

    hex_digits = F.substring(word, -64, 64)
    chunks = F.regexp_extract_all(hex_digits, F.lit("(.{8})"))
    large_value = F.aggregate(
        chunks,
        F.array_repeat(F.lit(0).cast(_WIDE_DECIMAL_TYPE), 3),
        merge_chunk,
        format_limbs,
    )
    return (
        F.when(
            hex_digits.startswith("0" * 48), F.conv(F.substring(word, -16, 16), 16, 10)
        )
        .when(
            hex_digits.startswith("0" * 33),
            _parse_low_128_bits(hex_digits).cast("string"),
        )
        .otherwise(large_value)
    )

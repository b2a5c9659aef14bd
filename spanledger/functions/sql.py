"""DuckDB SQL equivalents of this package's column expressions.

Each job package has a ``sql`` module of reference queries that define its jobs' expected output with default
parameters, written for clarity rather than performance. The queries require the source tables as views and a UTC
time zone. They are used only in tests, to verify the jobs' results.
"""

VALID_USD_OR_NULL = (
    "CASE WHEN amount_usd >= 0 AND amount_usd < 1e15 THEN amount_usd END"
)


def round_to_cents(usd: str) -> str:
    """Build SQL that rounds a value's decimal representation to two places, with ties rounded away from zero."""
    return f"CASE WHEN abs({usd}) < 1e15 THEN ({usd})::VARCHAR::DECIMAL(38, 20)::DECIMAL(38, 2)::DOUBLE ELSE {usd} END"


def hex_to_decimal_string(quantity: str) -> str:
    """Build SQL that converts a ``0x`` quantity of any size to a decimal string, or null if it is malformed."""
    return f"""CASE WHEN regexp_full_match({quantity}, '0x[0-9a-fA-F]+') THEN list_reduce(
        [('0x' || digit)::INTEGER::BIGNUM FOR digit IN string_split(substr({quantity}, 3), '')],
        lambda n, digit: n + n + n + n + n + n + n + n + n + n + n + n + n + n + n + n + digit)::VARCHAR END"""


def hex_to_number(quantity: str, sql_type: str = "BIGINT") -> str:
    """Build SQL that converts a ``0x`` quantity to ``sql_type``, or null if it is malformed or overflows."""
    return f"TRY_CAST({hex_to_decimal_string(quantity)} AS {sql_type})"


def is_word(text: str) -> str:
    """Build SQL that checks whether a string is exactly a lowercase 32-byte word."""
    return f"regexp_full_match({text}, '0x[0-9a-f]{{64}}')"

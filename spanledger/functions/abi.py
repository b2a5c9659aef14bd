"""Column expressions for decoding contract ABI-encoded data.

Data is a ``0x``-prefixed lowercase hex string, and offsets are in bytes. Contracts can emit arbitrary
data, so malformed input yields null instead of raising an error.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanledger.functions.hexadecimal import word_to_address, word_to_digits

WORD_BYTES = 32


def _slice_bytes(data: Column, offset: Column | int, size: Column | int) -> Column:
    return F.substring(
        data, F.lit(offset * 2 + 3).try_cast("int"), F.lit(size * 2).try_cast("int")
    )


def read_hex_at(
    data: Column, offset: Column | int, size: Column | int = WORD_BYTES
) -> Column:
    """Read ``size`` bytes at ``offset`` as hex digits, without the ``0x`` prefix."""
    return F.when(
        F.octet_length(data) >= (offset + size + 1) * 2,
        _slice_bytes(data, offset, size),
    )


def _read_size_at(data: Column, offset: Column | int) -> Column:
    """Read the length or pointer stored in the word at ``offset``."""
    return F.conv(
        F.regexp_extract(_slice_bytes(data, offset, WORD_BYTES), r"\A0{57}(.{7})", 1),
        16,
        10,
    ).try_cast("bigint")


def _read_length_prefixed_bytes(data: Column, offset: Column) -> Column:
    return read_hex_at(data, offset + WORD_BYTES, _read_size_at(data, offset))


def read_dynamic_bytes(data: Column, slot: int) -> Column:
    """Read the hex digits of the ``bytes`` or ``string`` value referenced by the word at index ``slot``."""
    return _read_length_prefixed_bytes(data, _read_size_at(data, slot * WORD_BYTES))


def add_hex_prefix(hex_digits: Column) -> Column:
    """Prefix hex digits with ``0x``."""
    return F.concat(F.lit("0x"), hex_digits)


def hex_to_utf8(hex_digits: Column) -> Column:
    """Decode hex digits as UTF-8, substituting the replacement character for invalid sequences."""
    return F.make_valid_utf8(F.unhex(hex_digits).cast("string"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` via a single-element array so ``value`` is evaluated once, however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _twos_complement(word: Column) -> Column:
    """Negate a word: keep trailing zeros, subtract the last nonzero digit from 16 and the higher digits from 15."""
    higher, lowest, zeros = (
        F.regexp_extract(word, r"\A(.*)([^0])(0*)\z", group) for group in (1, 2, 3)
    )
    digits = "0123456789abcdef"
    return F.concat(
        F.translate(higher, digits, digits[::-1]),
        F.translate(lowest, digits[1:], digits[:0:-1]),
        zeros,
    )


def _decode_elementary_value(hex_digits: Column, abi_type: Column) -> Column:
    """Decode an elementary ABI value to a string, preserving full numeric precision."""
    is_negative = abi_type.startswith("int") & (hex_digits >= "8")
    magnitude = F.when(is_negative, _twos_complement(hex_digits)).otherwise(hex_digits)
    number = F.concat(
        F.when(is_negative, "-").otherwise(""),
        _evaluate_once(magnitude, word_to_digits),
    )
    num_bytes = F.substring(abi_type, len("bytes") + 1, 2).try_cast("int")
    return (
        F.when(abi_type == "address", word_to_address(hex_digits))
        .when(abi_type.contains("int"), number)
        .when(abi_type == "bool", (hex_digits != "0" * 64).cast("string"))
        .when(abi_type == "string", hex_to_utf8(hex_digits))
        .otherwise(
            add_hex_prefix(F.coalesce(F.left(hex_digits, num_bytes * 2), hex_digits))
        )
    )


def _literal_fragment(text: Column | str) -> Column:
    """Build an output template fragment that holds JSON punctuation."""
    return F.struct(
        F.lit(text).alias("mark"), F.lit(None).cast("bigint").alias("place")
    )


def _placeholder_fragment(offset: Column) -> Column:
    """Build an output template fragment that refers to the value at ``offset`` in the data."""
    return F.struct(
        F.lit(None).cast("string").alias("mark"), offset.cast("bigint").alias("place")
    )


def _expand_path_step(data: Column, offset: Column, step: Column) -> Column:
    """Apply one path step to the placeholder at ``offset`` and return the fragments that replace it."""
    count = F.coalesce(step["count"], _read_size_at(data, offset))
    start = F.when(step["count"].isNull(), offset + WORD_BYTES).otherwise(offset)

    def build_item_fragments(base: Column, index: Column) -> Column:
        head = base + step["offset"] + index * step["stride"]
        placeholder = _placeholder_fragment(
            F.when(step["indirect"], base + _read_size_at(data, head)).otherwise(head)
        )
        return F.array(
            _literal_fragment(F.when(index > 0, ",").otherwise("")), placeholder
        )

    items = F.flatten(
        F.transform(F.array_repeat(start, count.cast("int")), build_item_fragments)
    )
    opening, closing = (
        F.array(_literal_fragment(F.when(step["is_list"], bracket).otherwise("")))
        for bracket in "[]"
    )
    # Guard against invalid lengths: an array cannot have more items than the data has words.
    return F.when(
        count * 2 * WORD_BYTES < F.octet_length(data), F.concat(opening, items, closing)
    )


def decode_fields(layout: Column, topics: Column, data: Column) -> Column:
    """Decode each field of a ``layout`` from ``event_layout`` into a struct of ``name``, ``type`` and ``value``.

    ``topics`` must be valid words or null. Scalars are decoded to strings, and arrays to JSON arrays of strings
    nested to match their type. Values missing from the log are null.
    """

    def decode_field(field: Column) -> Column:
        abi_type = field["kind"]

        def apply_step(fragments: Column, step: Column) -> Column:
            def expand_fragment(fragment: Column) -> Column:
                return F.nvl2(
                    fragment["mark"],
                    F.array(fragment),
                    _expand_path_step(data, fragment["place"], step),
                )

            return F.flatten(F.transform(fragments, expand_fragment))

        def format_value(hex_digits: Column) -> Column:
            text = _decode_elementary_value(hex_digits, abi_type)
            quoted = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
            return F.when(
                hex_digits.isNotNull(),
                F.when(field["type"].endswith("]"), quoted).otherwise(text),
            )

        def render_fragment(fragment: Column) -> Column:
            offset = fragment["place"]
            is_dynamic = abi_type.isin("bytes", "string")
            data_hex = F.when(
                is_dynamic, _read_length_prefixed_bytes(data, offset)
            ).otherwise(read_hex_at(data, offset))
            hex_digits = F.nvl2(
                field["topic"],
                _slice_bytes(F.get(topics, field["topic"]), 0, WORD_BYTES),
                data_hex,
            )
            return F.coalesce(
                fragment["mark"], _evaluate_once(hex_digits, format_value)
            )

        def concat_parts(parts: Column) -> Column:
            return F.when(F.forall(parts, F.isnotnull), F.array_join(parts, ""))

        root = F.array(_placeholder_fragment(F.lit(0))).cast(
            "array<struct<mark string, place bigint>>"
        )
        value = _evaluate_once(
            F.transform(F.aggregate(field["path"], root, apply_step), render_fragment),
            concat_parts,
        )
        return F.struct(
            field["name"].alias("name"),
            field["type"].alias("type"),
            value.alias("value"),
        )

    return F.transform(layout, decode_field)

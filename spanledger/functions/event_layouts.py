"""Arrow UDFs that derive event layouts, the location of each field in a log, from a contract's ABI.

Types can nest arbitrarily deep, so this step runs in Python, once per distinct ABI. Spark decodes the logs
themselves using the paths computed here. See ``spanledger.functions.abi``.
"""

import json
import re
import sys
from collections.abc import Iterator
from contextlib import suppress
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from spanledger.functions.keccak import keccak256

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A step maps one position in the data to ``count`` positions, starting at ``offset`` and ``stride`` bytes apart.
# A null count is read from the length prefix in the data. An ``indirect`` position holds a pointer to the value.
# If ``is_list`` is set, the positions are the elements of an array.
_STEP_TYPE = pa.struct(
    {
        "offset": pa.int64(),
        "stride": pa.int64(),
        "count": pa.int32(),
        "indirect": pa.bool_(),
        "is_list": pa.bool_(),
    }
)

# A field of elementary type ``kind``, read from ``topic`` if set and otherwise by following ``path``.
_FIELD_TYPE = pa.struct(
    {
        "name": pa.string(),
        "type": pa.string(),
        "kind": pa.string(),
        "topic": pa.int32(),
        "path": pa.list_(_STEP_TYPE),
    }
)

_EVENT_TYPE = pa.struct(
    {
        "topic_0": pa.string(),
        "topic_count": pa.int32(),
        "event_name": pa.string(),
        "layout": pa.list_(_FIELD_TYPE),
    }
)

_DECLARATION_TYPE = pa.struct(
    dict.fromkeys(
        ("signature", "indexed_mask", "topic_0", "input_names", "description"),
        pa.string(),
    )
)

_ARRAY_PATTERN = re.compile(r"(.+)\[([1-9][0-9]{0,5})?\]")
_ELEMENTARY_PATTERN = re.compile(
    r"address|bool|string|function|bytes[0-9]{0,2}|u?int[0-9]{1,3}"
)
_NAME_PATTERN = re.compile(r"[\w$]+", re.ASCII)
_TOPIC_PATTERN = re.compile(r"0x[0-9a-f]{64}")

# Larger than any real log, so an event that needs more bytes cannot be valid.
_MAX_BYTES = 2**30


def _parse_array_type(parameter: dict) -> tuple[dict | None, int | None]:
    """Return an array's element parameter and fixed length (None if dynamic), or (None, None) for a non-array."""
    match = _ARRAY_PATTERN.fullmatch(parameter["type"])
    return (
        (parameter | {"type": match[1]}, match[2] and int(match[2]))
        if match
        else (None, None)
    )


def _canonical_type(parameter: dict) -> str:
    if parameter["type"].startswith("tuple"):
        component_types = ",".join(
            map(_canonical_type, parameter.get("components") or [])
        )
        return f"({component_types}){parameter['type'].removeprefix('tuple')}"
    return parameter["type"]


def _is_dynamic(parameter: dict) -> bool:
    return bool(re.search(r"\b(string|bytes)\b|\[\]", _canonical_type(parameter)))


def _head_size_bytes(parameter: dict) -> int:
    if _is_dynamic(parameter):
        return 32
    element, length = _parse_array_type(parameter)
    if element:
        return min(length * _head_size_bytes(element), _MAX_BYTES)
    return (
        sum(map(_head_size_bytes, parameter["components"]))
        if parameter["type"] == "tuple"
        else 32
    )


def _assign_parameter_names(parameters: list[dict], prefix: str = "") -> list[dict]:
    names = (
        _NAME_PATTERN.fullmatch(parameter.get("name") or f"_{index}")[0]
        for index, parameter in enumerate(parameters)
    )
    return [
        parameter | {"name": prefix + name}
        for parameter, name in zip(parameters, names, strict=True)
    ]


def _data_fields(
    parameters: list[dict], path: list[tuple], parent_suffix: str = ""
) -> Iterator[tuple]:
    """Yield one field per elementary value, flattening an array of tuples into one array per component."""
    offset = 0
    for outer_param in parameters:
        parameter = outer_param
        steps = [*path, (offset, 0, 1, _is_dynamic(outer_param), False)]
        suffix = parent_suffix
        offset += _head_size_bytes(outer_param)
        while _parse_array_type(parameter)[0]:
            parameter, length = _parse_array_type(parameter)
            steps = [
                *steps,
                (0, _head_size_bytes(parameter), length, _is_dynamic(parameter), True),
            ]
            suffix = f"[{length or ''}]{suffix}"
        if parameter["type"] == "tuple":
            yield from _data_fields(
                _assign_parameter_names(
                    parameter["components"], f"{parameter['name']}."
                ),
                steps,
                suffix,
            )
        else:
            abi_type = _ELEMENTARY_PATTERN.fullmatch(parameter["type"])[0]
            yield parameter["name"], abi_type + suffix, abi_type, None, steps


def _topic_fields(parameters: list[dict], first_topic: int) -> Iterator[tuple]:
    """Yield one field per indexed parameter. Topics store value types directly and only a hash of other types."""
    for topic_index, parameter in enumerate(parameters, first_topic):
        is_value_type = _ELEMENTARY_PATTERN.fullmatch(
            parameter["type"]
        ) and not _is_dynamic(parameter)
        abi_type = parameter["type"] if is_value_type else "bytes32"
        yield parameter["name"], abi_type, abi_type, topic_index, []


def _suppress_malformed_entry() -> suppress:
    """Suppress parsing errors. ABIs are untrusted input, so a malformed entry is skipped without affecting others."""
    return suppress(AttributeError, KeyError, RecursionError, TypeError, ValueError)


def _parse_declaration(entry: dict) -> tuple:
    inputs = entry.get("inputs") or []
    topic = entry.get("topic")
    values = (
        f"{entry['name']}({','.join(map(_canonical_type, inputs))})",
        "".join(
            "1" if parameter.get("indexed") is True else "0" for parameter in inputs
        ),
        topic.lower() if isinstance(topic, str) else None,
        ",".join(parameter.get("name") or "" for parameter in inputs),
        json.dumps(entry, separators=(",", ":")),
    )
    # JSON escapes can produce invalid Unicode (lone surrogates), which is only detected on encoding.
    return tuple(value and value.encode() for value in values)


def _parse_declarations_batch(descriptions: pa.Array) -> pa.Array:
    def parse_events(abi_json: str | None) -> Iterator[tuple]:
        with _suppress_malformed_entry():
            for entry in json.loads(abi_json):
                with _suppress_malformed_entry():
                    if (
                        entry["type"] == "event"
                        and isinstance(entry["name"], str)
                        and entry["name"]
                    ):
                        yield _parse_declaration(entry)

    return pa.array(
        [list(parse_events(abi_json)) for abi_json in descriptions.to_pylist()],
        pa.list_(_DECLARATION_TYPE),
    )


def _build_layouts_batch(descriptions: pa.Array) -> pa.Array:
    hash_signature = cache(keccak256)

    def build_layout(event_json: str | None) -> tuple | None:
        with _suppress_malformed_entry():
            entry = json.loads(event_json)
            name = _NAME_PATTERN.fullmatch(entry["name"])[0]
            inputs = _assign_parameter_names(entry.get("inputs") or [])
            indexed = [
                parameter for parameter in inputs if parameter.get("indexed") is True
            ]
            non_indexed = [
                parameter
                for parameter in inputs
                if parameter.get("indexed") is not True
            ]
            match = _TOPIC_PATTERN.fullmatch(str(entry.get("topic")).lower())
            topic = (
                match[0]
                if match
                else hash_signature(
                    f"{name}({','.join(map(_canonical_type, inputs))})".encode()
                )
            )
            first_topic = 0 if entry.get("anonymous") else 1
            fields = [
                *_topic_fields(indexed, first_topic),
                *_data_fields(non_indexed, []),
            ]
            return (
                topic if first_topic else None,
                first_topic + len(indexed),
                name,
                fields,
            )
        return None

    return pa.array(map(build_layout, descriptions.to_pylist()), _EVENT_TYPE)


def parse_event_declarations(abi_json: Column | str) -> Column:
    """Parse the named events from a JSON ABI, in declaration order.

    Each event has a ``signature``, an ``indexed_mask`` with a 1 or 0 per input, its declared ``topic_0``,
    comma-separated ``input_names``, and its ABI entry as JSON in ``description``.
    """
    return F.arrow_udf(
        _parse_declarations_batch, from_arrow_type(pa.list_(_DECLARATION_TYPE))
    ).asNondeterministic()(abi_json)


def event_layout(event_json: Column | str) -> Column:
    """Return an event's ``topic_0``, ``topic_count``, ``event_name`` and ``layout``, or null for a malformed entry.

    ``topic_0`` is the declared topic, falling back to the signature hash. It is null for anonymous events.
    """
    return F.arrow_udf(
        _build_layouts_batch, from_arrow_type(_EVENT_TYPE)
    ).asNondeterministic()(event_json)

"""Arrow UDFs for flattening the call tree of a transaction trace.

Calls can nest 1,024 levels deep, which neither a Spark schema nor Spark's JSON parser supports, so this step
runs in Python on Arrow batches. It only traverses the tree; Spark interprets all the values.
"""

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COPIED_FIELDS = ("type", "from", "to", "value", "error")

_CALLS_TYPE = pa.list_(
    pa.struct(
        [
            ("path", pa.string()),
            ("depth", pa.int32()),
            ("sub_calls", pa.int32()),
            ("succeeded", pa.bool_()),
            *((name, pa.string()) for name in _COPIED_FIELDS),
        ]
    )
)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_root_call(response: str | None, decoder: json.JSONDecoder) -> dict | None:
    try:
        parsed = decoder.decode(response or "")
    except ValueError:
        return None
    except RecursionError as error:
        raise ValueError(
            "a trace is nested too deeply to be read, far beyond any chain's limit"
        ) from error
    result = parsed.get("result") if isinstance(parsed, dict) else None
    return result if isinstance(result, dict) else None


def _stringify(value: object) -> str | None:
    if isinstance(value, str):
        # Error messages are contract-controlled and may contain invalid Unicode escapes (lone surrogates).
        return value if value.isascii() else value.encode(errors="replace").decode()
    return None if value is None else json.dumps(value, separators=(",", ":"))


def _traverse_calls(root: dict) -> list[tuple]:
    rows = []
    stack = [(root, "", 0, True)]
    while stack:
        call, path, depth, ancestors_succeeded = stack.pop()
        call = call if isinstance(call, dict) else {}
        children = call["calls"] if isinstance(call.get("calls"), list) else []
        succeeded = ancestors_succeeded and call.get("error") is None
        rows.append(
            (
                path,
                depth,
                len(children),
                succeeded,
                *[_stringify(call.get(name)) for name in _COPIED_FIELDS],
            )
        )
        prefix = f"{path}_" if depth else ""
        for index in reversed(range(len(children))):
            stack.append((children[index], f"{prefix}{index}", depth + 1, succeeded))
    return rows


def _flatten_calls_batch(answers: pa.Array) -> pa.Array:
    decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
    roots = (_parse_root_call(response, decoder) for response in answers.to_pylist())
    return pa.array(
        [None if root is None else _traverse_calls(root) for root in roots], _CALLS_TYPE
    )


def _has_call_tree_batch(answers: pa.Array) -> pa.Array:
    decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
    return pa.array(
        [
            _parse_root_call(response, decoder) is not None
            for response in answers.to_pylist()
        ],
        pa.bool_(),
    )


def flatten_calls(response: Column | str) -> Column:
    """Return all calls in a JSON-RPC response in pre-order, or null if the response has no valid call tree.

    Each call has a ``path`` of child indices ("" for the root), a ``depth``, a ``sub_calls`` count, a ``succeeded``
    flag (true if it and all its ancestors succeeded), and its type, from, to, value and error as strings.
    """
    return F.arrow_udf(_flatten_calls_batch, from_arrow_type(_CALLS_TYPE))(response)


def has_call_tree(response: Column | str) -> Column:
    """Check whether the response contains a call tree that ``flatten_calls`` can parse."""
    return F.arrow_udf(_has_call_tree_batch, "boolean")(response)

"""Expressions for JSON with an unknown schema.

Built-in expressions can't recurse to an arbitrary depth, and the variant type neither sorts keys by
code point nor preserves the precision of long numbers, so canonicalization and path counting run in
Python on Arrow batches.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import suppress
from copy import copy
from datetime import datetime, timedelta
from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, Context, Decimal
from json.encoder import encode_basestring
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ISO_TIME = re.compile(
    r"(\d{4}-\d\d-\d\d)(?:[T ]((?!24)\d\d:\d\d:\d\d)(?:\.\d+)?(?:Z|[+-]\d\d:[0-5]\d)?)?",
    re.ASCII,
)
_NUMBER_WRAPPERS = {"$numberInt", "$numberLong", "$numberDouble", "$numberDecimal"}
_EXACT_CONTEXT = Context(prec=MAX_PREC, Emin=MIN_EMIN, Emax=MAX_EMAX)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
}


def canonicalize_document(text: Column | str, wrapped_numbers: bool = False) -> Column:
    """Return a struct of `object_id` and `canonical_json`, both null unless the text is a JSON object.

    `$oid` and `$date` wrappers become plain strings, keys are sorted and numbers are normalized, so
    equal documents serialize identically. With `wrapped_numbers`, the input is parsed as strict
    Extended JSON, which also wraps numbers and epoch-millisecond timestamps.
    """

    def canonicalize(texts: pa.Array) -> pa.Array:
        return _canonicalize_batch(
            texts, _unwrap_strict if wrapped_numbers else _unwrap
        )

    return arrow_udf(canonicalize, "object_id string, canonical_json string")(text)


def count_paths(df: DataFrame, group_col: str, text: str) -> DataFrame:
    """Count values, and the rows containing them, by `group_col`, field path and JSON type."""
    schema = f"{group_col} string, path string, json_type string, value_count bigint, line_count bigint"
    return (
        df.select(group_col, text)
        .mapInArrow(_count_paths_per_batch, schema)
        .groupBy(group_col, "path", "json_type")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum("line_count").alias("line_count"),
        )
    )


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _parse_objects(texts: pa.Array, object_hook=None) -> Iterator[dict | None]:
    decoder = json.JSONDecoder(
        parse_float=Decimal,
        parse_int=Decimal,
        parse_constant=_reject_constant,
        object_hook=object_hook,
    )
    for text in texts.to_pylist():
        try:
            yield (
                _decode(decoder, text)
                if text and text.lstrip().startswith("{")
                else None
            )
        except (ValueError, ArithmeticError):
            yield None


def _decode(decoder: json.JSONDecoder, text: str) -> dict:
    """Decode JSON, falling back to the pure-Python scanner for deeply nested input.

    The faster C scanner is limited by the C stack. The Python scanner, like `_serialize`, is limited only by memory.
    """
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 1000 + 2 * len(text)))
    try:
        return decoder.decode(text)
    except RecursionError:
        fallback_decoder = copy(decoder)
        fallback_decoder.scan_once = py_make_scanner(fallback_decoder)
        return fallback_decoder.decode(text)


class _Unwrapped(str):
    """Marker for an already unwrapped string, so that its parent object isn't mistaken for another wrapper."""


def _unwrap(members: dict) -> dict | str:
    if len(members) != 1:
        return members
    ((key, value),) = members.items()
    if type(value) is not str:
        return members
    if key == "$oid":
        return _Unwrapped(value)
    if key == "$date" and (match := _ISO_TIME.fullmatch(value)):
        try:
            datetime.fromisoformat(value)
        except ValueError:
            return members
        return _Unwrapped(f"{match[1]} {match[2] or '00:00:00'}")
    return members


def _unwrap_strict(members: dict) -> dict | str | Decimal:
    if len(members) == 1:
        ((key, value),) = members.items()
        with suppress(ArithmeticError):
            if (
                key in _NUMBER_WRAPPERS
                and type(value) is str
                and Decimal(value).is_finite()
            ):
                return Decimal(value)
            if key == "$date" and isinstance(value, Decimal):
                return _Unwrapped(
                    (
                        datetime(1970, 1, 1) + timedelta(milliseconds=int(value))
                    ).isoformat(" ", "seconds")
                )
    return _unwrap(members)


def _serialize(value) -> str:
    if isinstance(value, str):
        return encode_basestring(value)
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                [
                    f"{encode_basestring(key)}:{_serialize(value[key])}"
                    for key in sorted(value)
                ]
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join([_serialize(item) for item in value]) + "]"
    if isinstance(value, Decimal):
        number = value.normalize(_EXACT_CONTEXT) if value else Decimal(0)
        return format(number, "f" if abs(number.adjusted()) < 40 else "e")
    return json.dumps(value)


def _escape_surrogates(text: str) -> str:
    """Escape lone surrogates, which are allowed in JSON but can't be encoded as UTF-8."""
    return text.encode(errors="backslashreplace").decode()


def _canonicalize_batch(texts: pa.Array, unwrap: Callable) -> pa.Array:
    ids, serialized_docs = [], []
    for document in _parse_objects(texts, unwrap):
        object_id = document.get("_id") if isinstance(document, dict) else None
        ids.append(
            _escape_surrogates(object_id) if isinstance(object_id, str) else None
        )
        serialized_docs.append(
            None if document is None else _escape_surrogates(_serialize(document))
        )
    columns = [pa.array(ids, pa.string()), pa.array(serialized_docs, pa.string())]
    return pa.StructArray.from_arrays(columns, ["object_id", "canonical_json"])


def _iter_typed_paths(document: dict) -> Iterator[tuple[str, str]]:
    stack = list(document.items())
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", item) for item in value]


def _count_paths_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        value_counts, line_counts = Counter(), Counter()
        for group, document in zip(
            batch.column(0).to_pylist(), _parse_objects(batch.column(1))
        ):
            path_keys = [
                (group, path, json_type)
                for path, json_type in _iter_typed_paths(document or {})
            ]
            value_counts.update(path_keys)
            line_counts.update(set(path_keys))
        if value_counts:
            groups, paths, json_types = zip(*value_counts)
            labels = [
                pa.array(column, pa.string())
                for column in (groups, map(_escape_surrogates, paths), json_types)
            ]
            counts = [
                pa.array([counter[key] for key in value_counts])
                for counter in (value_counts, line_counts)
            ]
            names = [
                batch.schema.names[0],
                "path",
                "json_type",
                "value_count",
                "line_count",
            ]
            yield pa.record_batch(labels + counts, names)

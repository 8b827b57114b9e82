"""Parse JSON request payloads into feature vectors."""

import json
import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_overlap,
    arrow_udf,
    col,
    lit,
    regexp_extract_all,
    try_validate_utf8,
    when,
)

from barcast.schemas import N_SELECTED_FEATURES

# Grammar of a simple body: a JSON object that contains only a numeric "features" array.
_SPACE = r"[ \t\r\n]*+"
_NUMBER = rf"{_SPACE}-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+{_SPACE}"
_LIST = rf"\[(?:{_NUMBER}(?:,{_NUMBER})*+|{_SPACE})\]"
_SIMPLE_BODY_PATTERN = _SPACE.join(
    [r"\A", r"\{", '"features"', ":", _LIST, r"\}", r"\z"]
)
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]|\\.)*+"?|[][{}])', re.DOTALL)
# Covers the top-level object and its fields. Deeper values are never part of a feature vector.
_MAX_READ_DEPTH = 2


def _parse_simple_body(payload: Column) -> Column:
    """Extract the numbers from a simple body, or return null if any of them overflows."""
    values = regexp_extract_all(payload, lit(r"-?\d[\d.eE+-]*+"), 0).cast(
        "array<double>"
    )
    return when(~arrays_overlap(values, lit([math.inf, -math.inf])), values)


def _reject_non_json_constant(token: str) -> None:
    raise ValueError(f"{token} is not JSON")


def _decode_at_any_depth(decoder: json.JSONDecoder, payload: str) -> object:
    """Decode a payload, falling back to iterative parsing if it exceeds the recursion limit.

    The fallback validates each array or object as it closes, and replaces those nested deeper
    than ``_MAX_READ_DEPTH`` with null.
    """
    try:
        return decoder.decode(payload)
    except RecursionError:
        stack = [[]]
    for token in _STRING_OR_BRACKET.split(payload):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            fragment = "".join(stack.pop())
            decoder.decode(fragment)
            stack[-1].append(fragment if len(stack) <= _MAX_READ_DEPTH else " null ")
    if len(stack) > 1:
        raise ValueError("a list or object is never closed")
    return decoder.decode("".join(stack[0]))


def _feature_lists(payloads: pa.Array) -> pa.Array:
    """Parse each payload into a list of finite numbers, or null if it is malformed.

    Spark's JSON parsers are too permissive for this: they accept trailing text, quoted numbers and
    an array in place of the object.
    """
    decoder = json.JSONDecoder(
        parse_int=float, parse_constant=_reject_non_json_constant
    )

    def parse_features(payload: str) -> list[float] | None:
        try:
            values = _decode_at_any_depth(decoder, payload)["features"]
        except (KeyError, TypeError, ValueError):
            return None
        if isinstance(values, list) and all(
            type(v) is float and math.isfinite(v) for v in values
        ):
            return values
        return None

    encoded = payloads.dictionary_encode()
    parsed = pa.array(
        map(parse_features, encoded.dictionary.to_pylist()), pa.list_(pa.float64())
    )
    return parsed.take(encoded.indices)


def parse_payloads(requests: DataFrame, width: int = N_SELECTED_FEATURES) -> DataFrame:
    """Replace ``payload`` with ``status``, ``n_values`` and, if the status is 'ok', ``features``.

    A payload must be a single strict JSON object whose "features" field is an array of ``width``
    finite numbers. Any other length is 'wrong_length', and anything else is 'malformed'. Other
    fields may be nested to any depth. Supports streaming DataFrames. Payloads without other fields
    are parsed with built-in functions; only the rest go through a Python UDF.
    """
    payload = try_validate_utf8("payload")
    is_simple = col("_is_plain")
    udf_values = arrow_udf(_feature_lists, "array<double>")(when(~is_simple, payload))
    values = when(is_simple, _parse_simple_body(payload)).otherwise(udf_values)
    classified_df = requests.withColumn(
        "_is_plain", payload.rlike(_SIMPLE_BODY_PATTERN)
    )
    n_values = array_size("_numbers")
    status = (
        when(n_values.isNull(), "malformed")
        .when(n_values != width, "wrong_length")
        .otherwise("ok")
    )
    return classified_df.withColumn("_numbers", values).select(
        *requests.drop("payload").columns,
        status.alias("status"),
        n_values.alias("n_values"),
        when(n_values == width, col("_numbers")).alias("features"),
    )

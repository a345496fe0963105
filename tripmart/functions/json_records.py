"""Strict parsing of response bodies expected to be JSON arrays of objects.

``from_json`` alone is too permissive for ingestion. It ignores trailing content, accepts null
elements, and reformats values that it returns as strings, so that a fare of ``12.50`` becomes
``12.5`` and an id of ``100000001.0`` becomes ``1.00000001E8``. These functions handle those cases.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Keys of the envelope that wraps each body for parsing; random so that a body cannot spoof them.
_BODY = secrets.token_hex(8)
_END = secrets.token_hex(8)

_STRING_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_NUMBER_PATTERN = r"-?[0-9][0-9.eE+-]*"
_ROUND_TRIP_NUMBER_PATTERN = (
    r"(?:-?[0-9]{1,7}\.(?:[0-9]{0,2}[1-9]|0)|(?!-0)-?[0-9]+)(?![0-9.eE])"
)
_FLAT_CONTAINER_PATTERN = rf'[\[{{](?:[^"\[\]{{}}]+|{_STRING_PATTERN})*+[\]}}]'

# Detects field values that Spark might reformat. String contents can only cause false positives.
_NEEDS_QUOTING_PATTERN = rf':(?<=["\s]:)\s*+(?!["tfn]|{_ROUND_TRIP_NUMBER_PATTERN})'
# Splits a body into fragments that Spark preserves and ": value" fragments that it would
# reformat. A typical body is a single fragment. A regex cannot balance brackets, so everything
# from the first value with nested containers onward is captured as one fragment.
_FRAGMENT_PATTERN = (
    rf'(?s)(?:{_STRING_PATTERN}|[^":]+|:\s*(?:(?=["tfn])|{_ROUND_TRIP_NUMBER_PATTERN}))++'
    rf"|:\s*(?:{_NUMBER_PATTERN}|{_FLAT_CONTAINER_PATTERN})|.+"
)
_NESTED_START_PATTERN = rf'(?s)\A:\s*[\[{{](?:[^"\[\]{{}}]+|{_STRING_PATTERN})*+[\[{{]'
# Tokenizes that final fragment in the same way, except that each bracket ends a token.
_TOKEN_PATTERN = (
    rf'(?s)(?:{_STRING_PATTERN}|[^":\[\]{{}}]+|:\s*(?:(?=["tfn])|{_ROUND_TRIP_NUMBER_PATTERN}))++'
    rf"|:\s*(?:{_NUMBER_PATTERN}|[\[{{])|."
)


def record_count(body: Column) -> Column:
    """Return the record count, or null if the body is not a JSON array of objects.

    No field values are materialized, so this is about ten times cheaper than a full parse.
    """
    return F.array_size(_parse_object_array(body, "struct<>"))


def parse_record_structs(body: Column, fields: Sequence[str]) -> Column:
    """Parse records into structs of the given fields, returning null if the body is malformed.

    Values keep their original JSON formatting. Field names are case-sensitive, and both missing
    fields and JSON nulls become null.
    """
    fields_ddl = ", ".join(f"`{name}` string" for name in fields)
    return _parse_object_array(_preserve_raw_values(body), f"struct<{fields_ddl}>")


def parse_record_maps(body: Column, verbatim: bool = True) -> Column:
    """Parse records into string maps, which distinguish missing fields from null values.

    If only keys and nulls matter, ``verbatim=False`` skips the cost of preserving formatting.
    """
    return _parse_object_array(
        _preserve_raw_values(body) if verbatim else body, "map<string, string>"
    )


def json_object(**fields: Column) -> Column:
    """Serialize the fields, in order, to a JSON object with string or null values."""
    columns = [value.cast("string").alias(name) for name, value in fields.items()]
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _parse_object_array(text: Column, record_type: str) -> Column:
    # Wrap the text between two random keys, so trailing content after the array causes a syntax
    # error, an extra key or a missing key. Spark sets `damaged` if it tolerated a parse error.
    wrapped = F.concat(
        F.lit(f'{{"parts":{{"{_BODY}":['), text, F.lit(f'],"{_END}":[]}}}}')
    )
    schema = f"parts map<string, array<array<{record_type}>>>, damaged string"
    parsed = F.from_json(
        wrapped,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damaged"},
    )

    def extract_records_if_valid(envelope: Column) -> Column:
        arrays = F.get(F.map_values(envelope["parts"]), 0)
        records = F.get(arrays, 0)
        is_single_array = (F.map_keys(envelope["parts"]) == F.lit([_BODY, _END])) & (
            F.size(arrays) == 1
        )
        is_valid = (
            F.isnull(envelope["damaged"])
            & is_single_array
            & F.forall(records, F.isnotnull)
        )
        return F.when(is_valid, records)

    return _evaluate_once(parsed, extract_records_if_valid)


def _preserve_raw_values(body: Column) -> Column:
    def quote_fragment(fragment: Column) -> Column:
        is_nested = fragment.startswith(":") & fragment.rlike(_NESTED_START_PATTERN)
        return F.when(is_nested, _quote_nested_values(fragment)).otherwise(
            _quote_value(fragment)
        )

    fragments = F.transform(
        F.regexp_extract_all(body, F.lit(_FRAGMENT_PATTERN), 0), quote_fragment
    )
    return F.when(
        body.rlike(_NEEDS_QUOTING_PATTERN), F.array_join(fragments, "")
    ).otherwise(body)


def _quote_nested_values(fragment: Column) -> Column:
    """Tokenize a fragment and quote its values, buffering each until its brackets are balanced."""

    def make_state(output: Column, buffer: Column, depth: Column) -> Column:
        return F.struct(
            output.alias("done"), buffer.alias("held"), depth.alias("depth")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        last_char = F.right(token, F.lit(1))
        in_value = (acc["depth"] > 0) | token.startswith(":")
        depth_delta = last_char.isin("[", "{").cast("int") - last_char.isin(
            "]", "}"
        ).cast("int")
        depth = acc["depth"] + depth_delta
        buffer = F.concat(acc["held"], token)
        flushed_state = make_state(
            F.concat(acc["done"], _quote_value(buffer)), F.lit(""), F.lit(0)
        )
        return F.when(
            in_value & (depth > 0), make_state(acc["done"], buffer, depth)
        ).otherwise(flushed_state)

    tokens = F.regexp_extract_all(fragment, F.lit(_TOKEN_PATTERN), 0)
    initial_state = make_state(F.lit(""), F.lit(""), F.lit(0))
    return F.aggregate(
        tokens,
        initial_state,
        consume_token,
        lambda acc: F.concat(acc["done"], acc["held"]),
    )


def _quote_value(fragment: Column) -> Column:
    """Rewrite a well-formed ``: value`` fragment as ``:"value"``; return others unchanged."""
    value = F.btrim(F.substr(fragment, F.lit(2)), F.lit(" \t\r\n"))
    parsed = F.from_json(
        F.concat(F.lit("["), value, F.lit(",0]")), "array<string>", _STRICT_JSON_OPTIONS
    )
    quoted = F.btrim(F.to_json(F.array(value)), F.lit("[]"))
    is_value = fragment.startswith(":") & (F.size(parsed) == 2)
    return F.when(is_value, F.concat(F.lit(":"), quoted)).otherwise(fragment)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return F.get(F.transform(F.array(value), func), 0)

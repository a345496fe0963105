"""Parse raw API responses into ticket and departure records.

The column expressions are large and immutable, so each is built once and cached across runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.dates import parse_day
from tripmart.functions.json_records import (
    record_count,
    parse_record_maps,
    parse_record_structs,
)
from tripmart.functions.numbers import clean_id, parse_double, parse_integer
from tripmart.operators.columns import with_column_computed_once

IS_HTTP_OK = "status_code = 200"
# Sort keys for the arrival order of responses and of the records within them.
RESPONSE_ORDER = ("fetched_at", "response_id")
RECORD_ORDER = (*RESPONSE_ORDER, "record_pos")

_TICKET_FIELD_BY_COLUMN = dict(zip(schemas.TICKETS.names, schemas.TICKET_FIELDS))
_PARSERS_BY_TYPE = {
    schemas.TEXT: lambda col: col,
    schemas.INT: lambda col: parse_integer(col, "int"),
    schemas.LONG: parse_integer,
    schemas.DOUBLE: parse_double,
    schemas.DATE: parse_day,
}
# Fast path: a departure record with no nulls has every required field. The body is reparsed as
# maps only when this check is inconclusive, to distinguish missing fields from null values.
_HAS_NO_NULLS = f"r -> concat(r.{', r.'.join(schemas.DEPARTURE_FIELDS)}) IS NOT NULL"


def latest_record_order() -> list[Column]:
    """Return sort expressions for latest response first, then ascending record position."""
    return [*map(F.desc, RESPONSE_ORDER), F.asc("record_pos")]


def validate_ticket_responses(responses: DataFrame) -> DataFrame:
    """Add ``record_count`` for valid responses and a ``failure`` reason for invalid ones."""
    failure = F.expr("""CASE WHEN record_count IS NOT NULL THEN NULL
                WHEN status_code IS NULL THEN 'no_answer'
                WHEN status_code = 200 THEN 'unreadable'
                ELSE 'refused' END""")
    with_counts = with_column_computed_once(responses, "record_count", _ticket_count())
    return with_counts.withColumn("failure", failure)


def raw_ticket_records(
    responses: DataFrame,
    columns: Sequence[str] = schemas.TICKETS.names,
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode valid responses to one row per record, with ``record_pos`` and string ticket columns.

    ``keep`` lists SQL expressions on the response to pass through. Limiting ``columns`` to those
    needed lets the parser skip the other fields.
    """
    projected = responses.filter(IS_HTTP_OK).selectExpr(*keep, "body")
    return _flatten_record(
        projected.select("*", _explode_tickets(tuple(columns))).drop("body"), columns
    )


def ticket_records(responses: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """Parse records into the ticket table's format, normalizing agency and clerk IDs."""
    return raw_ticket_records(responses, keep=keep).withColumns(_clean_ids())


def validate_lookup_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed ``records``, required fields ``missing`` from all of them, and a ``verdict``.

    ``verdict`` is the validation status: 'ok', 'empty', 'missing_fields' or 'unreadable'.
    """
    verdict = F.expr("""CASE WHEN records IS NULL THEN 'unreadable'
                WHEN size(records) = 0 THEN 'empty'
                WHEN size(missing) > 0 THEN 'missing_fields'
                ELSE 'ok' END""")
    parsed = with_column_computed_once(responses, "records", _departure_array())
    return parsed.withColumn("missing", _missing_fields()).withColumn(
        "verdict", verdict
    )


def is_accepted_lookup() -> Column:
    """Check whether ``verdict`` would be 'ok'. Cheaper than full validation: only keys are kept."""
    return F.array_size(_required_fields_not_in(F.flatten(_field_names()))) == 0


def incomplete_record_count() -> Column:
    """Count a validated response's records that lack a required field; null if unparseable."""
    incomplete = F.filter(
        _field_names(), lambda names: F.size(_required_fields_not_in(names)) > 0
    )
    return F.when(F.expr(f"forall(records, {_HAS_NO_NULLS})"), 0).otherwise(
        F.array_size(incomplete)
    )


def rejected_lookup_responses(validated: DataFrame) -> DataFrame:
    """Return responses that failed validation, with their bodies and rejection reasons."""
    return validated.filter("verdict IN ('unreadable', 'missing_fields')").selectExpr(
        *schemas.LOOKUP_RESPONSES.names,
        "verdict",
        "array_join(missing, ',') AS missing_fields",
    )


def departure_records(validated: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """Explode accepted responses to one row per record, with ``record_pos`` and typed columns."""
    accepted = validated.filter("verdict = 'ok'")
    exploded = accepted.selectExpr(*keep, "posexplode(records) AS (record_pos, record)")
    return _flatten_record(exploded, schemas.DEPARTURES.names).withColumns(
        _typed_values()
    )


def _flatten_record(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Flatten the ``record`` struct, which must be the last column, using the given names."""
    other_columns = df.columns[:-1]
    return df.select(*other_columns, "record.*").toDF(*other_columns, *names)


@cache
def _ticket_count() -> Column:
    return F.when(F.expr(IS_HTTP_OK), record_count(F.col("body")))


@cache
def _explode_tickets(columns: tuple[str, ...]) -> Column:
    records = parse_record_structs(
        F.col("body"), [_TICKET_FIELD_BY_COLUMN[name] for name in columns]
    )
    return F.posexplode(records).alias("record_pos", "record")


@cache
def _clean_ids() -> dict[str, Column]:
    return {
        name.lower(): clean_id(F.col(name.lower())) for name in schemas.TICKET_ID_FIELDS
    }


@cache
def _departure_array() -> Column:
    return parse_record_structs(F.col("body"), list(schemas.DEPARTURE_FIELDS))


@cache
def _missing_fields() -> Column:
    can_skip_reparse = F.expr(f"size(records) = 0 OR exists(records, {_HAS_NO_NULLS})")
    return F.when(can_skip_reparse, F.array()).otherwise(
        _required_fields_not_in(F.flatten(_field_names()))
    )


def _field_names() -> Column:
    return F.transform(parse_record_maps(F.col("body"), verbatim=False), F.map_keys)


def _required_fields_not_in(names: Column) -> Column:
    return F.array_except(F.lit(sorted(schemas.DEPARTURE_FIELDS)), names)


@cache
def _typed_values() -> dict[str, Column]:
    return {
        c.name: _PARSERS_BY_TYPE[c.dataType](F.col(c.name)) for c in schemas.DEPARTURES
    }

"""Scoring request validation: typed fields from received text, with a reject reason.

Requests arrive as text. Each field is parsed strictly (see ``functions.text``): integer
fields may carry outer white space, number fields may not. The first failing field, in
declaration order, names the rejection. Validation is a single
projection, so it runs the same on a batch table and on a stream of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.text import strict_int, strict_number

INT_FIELDS = ("hour", "day_of_week")
NUMBER_FIELDS = ("lag_1", "lag_2", "rolling_mean_4")


def _first_failure(checks: list[tuple[str, object]]):
    reason = None
    for name, ok in checks:
        reason = F.when(~ok, F.lit(name)) if reason is None else reason.when(~ok, F.lit(name))
    return reason


def _typed_fields(zone_parser: dict) -> dict:
    parsers = dict(zone_parser)
    parsers.update({c: strict_int(F.col(c)) for c in INT_FIELDS})
    parsers.update({c: strict_number(F.col(c), allow_outer_space=True) for c in NUMBER_FIELDS})
    return parsers


def validate_trip_requests(requests: DataFrame) -> DataFrame:
    """``request_id``, typed ``zone_id, hour, day_of_week, lag_1, lag_2, rolling_mean_4``
    (all null when rejected) and ``reject_reason`` (null when valid). No range checks:
    hour 99 or an unknown zone id is valid."""
    parsed = _typed_fields({"zone_id": strict_int(F.col("zone_id"))})
    order = ["zone_id", *INT_FIELDS, *NUMBER_FIELDS]
    staged = requests.select("request_id", *[parsed[c].alias(c) for c in order])
    reason = _first_failure([(c, F.col(c).isNotNull()) for c in order])
    valid = reason.isNull()
    return staged.select(
        "request_id", *[F.when(valid, F.col(c)).alias(c) for c in order], reason.alias("reject_reason")
    )


def validate_booking_requests(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``request_id``, the echoed ``zone_name``, its dictionary ``zone_id`` and typed
    fields (only on valid rows) and ``reject_reason``: the first failing field name, or
    ``Unknown zone: <name>`` when every field parses but the name is not in the
    dictionary (exact match: case, spaces and Unicode form matter)."""
    order = [*INT_FIELDS, *NUMBER_FIELDS]
    parsed = _typed_fields({})
    staged = requests.select(
        "request_id", "zone_name", *[parsed[c].alias(c) for c in order]
    ).join(dictionary.select("zone_name", "zone_id"), "zone_name", "left")
    field_reason = _first_failure(
        [("zone_name", F.col("zone_name").isNotNull())] + [(c, F.col(c).isNotNull()) for c in order]
    )
    reason = F.coalesce(
        field_reason,
        F.when(F.col("zone_id").isNull(), F.concat(F.lit("Unknown zone: "), F.col("zone_name"))),
    )
    valid = reason.isNull()
    return staged.select(
        "request_id", "zone_name",
        F.when(valid, F.col("zone_id")).alias("zone_id"),
        *[F.when(valid, F.col(c)).alias(c) for c in order],
        reason.alias("reject_reason"),
    )

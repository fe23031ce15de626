"""Booking CSV exports whose lines were wrapped in quotes: repair and strict parsing.

The repair is line-local, so it runs as a projection over ``spark.read.text`` output (or
a table of numbered lines) with no shuffle. Parsing follows RFC 4180 strictly with one
regular expression per line, inside whole-stage code generation; a line that does not
fit is quarantined with its number instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.functions.text import repair_export_line, strict_boolean, strict_number
from zonecast.sources.tables import BOOKING_EXPORT_HEADER, BOOKING_FIELDS
from zonecast.workspace import cut_lineage

# One RFC 4180 field: quoted (doubled quotes inside) or plain (no quote, no comma).
# Possessive repeats keep the match iterative, so a field may have any length.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_EACH_FIELD = rf",({_FIELD})"


def repair_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` with outer white space, then outer quotes, removed."""
    return lines.select("line_no", repair_export_line(F.col("line")).alias("line"))


def write_repaired_text(repaired: DataFrame, path: str, replace: bool = True) -> None:
    """Write repaired lines as text in ``line_no`` order; with ``replace`` any earlier
    output at ``path`` is replaced, else ``path`` must be new. A range sort keeps the
    order across part files (part 0 holds the first lines)."""
    repaired.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line").write.mode(
        "overwrite" if replace else "errorifexists"
    ).text(path)


def write_booking_csv(rows: DataFrame, path: str) -> None:
    """Write typed booking rows as CSV with the export's header names (every part file
    starts with the header), readable again with ``tables.read_booking_csv``. ``path``
    must be new."""
    named = rows.select(*[F.col(col).alias(header) for header, col, _ in BOOKING_FIELDS])
    # keep outer spaces: a zone name with a trailing space is a different zone
    named.write.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``(line_no, line)``; numbers follow file and line order."""
    raw = spark.read.text(path).select(F.col("value").alias("line"))
    return raw.select(F.monotonically_increasing_id().alias("line_no"), "line")


def _unquote(field):
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).otherwise(field)


def _typed(text, typ):
    empty_to_null = F.when(text != "", text)
    if isinstance(typ, T.BooleanType):
        return strict_boolean(empty_to_null)
    if isinstance(typ, T.DoubleType):
        return strict_number(empty_to_null)
    return empty_to_null


def _good(text, typ):
    """A field fits its type: empty (null), or parses as that type."""
    if isinstance(typ, T.StringType):
        return F.lit(True)
    return (text == "") | _typed(text, typ).isNotNull()


def parse_repaired_lines(repaired: DataFrame, keep: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split repaired lines into typed booking rows and quarantined lines.

    Empty lines and header lines are dropped. A good line has exactly 20 fields that fit
    the declared types. Returns ``(rows, quarantine)``; the quarantine keeps ``line_no``,
    the repaired ``line`` and a ``reason``. With ``keep``, the parsed lines are written to
    the shared checkpoint folder so that using both outputs parses each line once."""
    body = repaired.where((F.col("line") != "") & (F.col("line") != F.lit(BOOKING_EXPORT_HEADER)))
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(_EACH_FIELD), 1), _unquote)
    # The split fields feed the shape check, every type check and every output column.
    # Emitting them from a generator makes Spark compute them once per line: filters on
    # the result cannot be rewritten to recompute a generator's output.
    shaped = body.select(
        "line_no", "line",
        F.inline(F.array(F.struct(F.col("line").rlike(_LINE).alias("_rfc"), fields.alias("_f")))),
    )
    n = len(BOOKING_FIELDS)
    texts = [F.try_element_at(F.col("_f"), F.lit(i + 1)) for i in range(n)]
    fits = F.lit(True)
    for (_, _, typ), text in zip(BOOKING_FIELDS, texts):
        fits = fits & _good(text, typ)
    reason = (
        F.when(~F.col("_rfc"), F.lit("not RFC 4180"))
        .when(F.size("_f") != n, F.lit("wrong field count"))
        .when(~fits, F.lit("field does not fit its type"))
    )
    checked = shaped.withColumn("reason", reason)
    if keep:
        checked = cut_lineage(checked)
    rows = checked.where(F.col("reason").isNull()).select(
        "line_no", *[_typed(text, typ).cast(typ).alias(col) for (_, col, typ), text in zip(BOOKING_FIELDS, texts)]
    )
    quarantine = checked.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return rows, quarantine

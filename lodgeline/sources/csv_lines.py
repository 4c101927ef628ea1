"""CSV export files delivered as lines (file name, line number, text), parsed on executors.

Each file's first line is a header and is skipped, as are empty lines. A record is split into
fields with one regular expression: a field is either enclosed in double quotes (a doubled quote
inside stands for one quote) or runs to the next comma. Every step is a built-in expression, so
files of any size are split across tasks by line, never read whole by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.sources.tables import BOOKING_FIELDS

# One field preceded by its separating comma: quoted (maybe followed by stray text, or left open to the
# end of the line), or plain text up to the next comma. The quoted part never gives back what it has
# matched, so its length costs no stack and a doubled quote can't end the field.
FIELD_PATTERN = r',("(?:[^"]|"")*+(?:"[^,]*)?|[^,]*)'
QUOTED_PATTERN = r'^"((?:[^"]|"")*+)"?(.*)$'
NULL_MARKER = "\\N"


def split_record(line: Column) -> Column:
    """Array of raw fields of one record (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, QUOTED_PATTERN, 1)
    rest = F.regexp_extract(field, QUOTED_PATTERN, 2)
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def _typed(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, bad): the field converted to dtype, and whether a present value failed to convert."""
    missing = raw.isNull() | (raw == NULL_MARKER)
    if isinstance(dtype, T.StringType):
        return F.when(~missing, raw), F.lit(False)
    absent = missing | (raw == "")
    if isinstance(dtype, T.BooleanType):
        value = F.when(raw == "1", F.lit(True)).when(raw == "0", F.lit(False))
    else:
        value = raw.try_cast(dtype)
    value = F.when(~absent, value)
    return value, (~absent & value.isNull())


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its fields: src_file, src_line, field_count, reason, and the typed
    36 booking columns. reason is NULL for a loadable line, 'field_count' or 'type' otherwise."""
    record = F.regexp_replace(F.col("line"), r"\r\z", "")
    records = (lines.where(F.col("line_no") != 1)
               .select("src_file", F.col("line_no").alias("src_line"), record.alias("record"))
               .where(F.col("record") != ""))
    return parse_records(records)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse (src_file, src_line, record) rows, one CSV record each, into typed booking columns.

    The work is staged in narrow projections (split, then pick fields, then convert) so each
    regular expression runs once per field and the generated code stays compact.
    """
    split = records.select("src_file", "src_line",
                           F.transform(split_record(F.col("record")), unquote).alias("f"))
    raw_names = [f"_raw{i}" for i in range(len(BOOKING_FIELDS))]
    picked = split.select("src_file", "src_line", F.size("f").cast("int").alias("field_count"),
                          *[F.get(F.col("f"), i).alias(r) for i, r in enumerate(raw_names)])
    typed, bad_flags = [], []
    for raw_name, (name, dtype) in zip(raw_names, BOOKING_FIELDS):
        value, bad = _typed(F.col(raw_name), dtype)
        typed.append(value.alias(name))
        bad_flags.append(bad.alias(f"_bad_{name}"))
    converted = picked.select("src_file", "src_line", "field_count", *typed, *bad_flags)
    any_bad = F.array_contains(F.array(*[F.col(f"_bad_{n}") for n, _ in BOOKING_FIELDS]), True)
    reason = (F.when(F.col("field_count") != len(BOOKING_FIELDS), F.lit("field_count"))
              .when(any_bad, F.lit("type")))
    return converted.select("src_file", "src_line", "field_count", reason.alias("reason"),
                            *[n for n, _ in BOOKING_FIELDS])


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("src_file", "src_line", *[n for n, _ in BOOKING_FIELDS])


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("reason").isNotNull())
            .select("src_file", F.col("src_line").alias("line_no"), "reason", "field_count"))

"""Parse delivered CSV and JSON-lines files, stored one row per line.

The landing table has one row per delivered line (line_id, file_name,
line_no, line, received_at).  Parsing is column expressions only:

* CSV fields are read with ``from_csv``, all as text; the first line of every
  delivery of a file is its header, joined back to that delivery's data lines.
* JSON objects are read with ``from_json`` into ``map<string,string>``: every
  value arrives as text (numbers, quoted numbers and booleans alike), which
  is then validated and cast per column.  A line that is not exactly one
  complete object yields a null map.

Both formats end in the same record shape -- a ``map<string,string>`` per
line -- so validation, casting and quarantine are shared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.barriers import computed_once, rows_where
from .tables import RECORD_COLUMNS, RECORD_FIELDS

CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop a trailing carriage return; mark the format from the file suffix."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    fmt = (
        F.when(F.col("file_name").endswith(".csv"), F.lit("csv"))
        .when(F.col("file_name").endswith(".jsonl"), F.lit("jsonl"))
        .otherwise(F.lit("unknown"))
    )
    return lines.withColumn("line", text).withColumn("format", fmt)


def field_count(line: Column) -> Column:
    """Number of fields of one CSV line: its commas outside quotes, and one."""
    unquoted = F.regexp_replace(line, '"[^"]*"', "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def csv_fields(line: Column, widest: int = len(RECORD_COLUMNS)) -> Column:
    """The fields of one CSV line as ``array<string>``, quotes removed; at most ``widest``."""
    schema = ", ".join(f"f{i} string" for i in range(widest))
    parsed = F.from_csv(line, schema, CSV_OPTIONS)
    # An empty field and one that the line lacks are both read as null.
    return F.slice(F.array(*[F.coalesce(parsed[f"f{i}"], F.lit("")) for i in range(widest)]), F.lit(1), F.least(field_count(line), F.lit(widest)))


def csv_records(lines: DataFrame) -> DataFrame:
    """Data lines of .csv files as ``record`` maps keyed by their header.

    Adds ``fields`` (the data line's field count) and ``header_fields`` (the
    header's).  Header lines and blank lines are left out.  When counts
    differ, the map is built over the shorter of the two, so a short line
    gets nulls for its missing fields.  Of columns with the same name, or
    without any, the first counts.  A file delivered again under its own
    name has a header for each delivery (``received_at``).
    """
    csv = clean_lines(lines).filter(F.col("format") == "csv")
    first = csv.filter(F.col("line_no") == 1).groupBy("file_name", "received_at").agg(F.min_by("line", "line_id").alias("line"))
    widest = first.agg(F.max(field_count(F.col("line")))).first()[0] or 1
    headers = first.select(
        F.col("file_name").alias("_file"), F.col("received_at").alias("_received"), F.transform(csv_fields(F.col("line"), widest), lambda name: F.coalesce(name, F.lit(""))).alias("header"),
    )
    headers = computed_once(headers.withColumn("distinct_names", F.size(F.array_distinct("header")) == F.size("header")))
    data = computed_once(
        csv.filter((F.col("line_no") != 1) & (F.col("line") != "")).select(
            "line_id", "file_name", "line_no", "received_at", "format",
            csv_fields(F.col("line"), widest).alias("values"), field_count(F.col("line")).alias("fields"),
        )
    )
    same_delivery = (F.col("file_name") == F.col("_file")) & F.col("received_at").eqNullSafe(F.col("_received"))
    joined = data.join(headers, same_delivery, "left")
    n = F.least(F.size("header"), F.size("values"))
    named = F.transform(F.slice("header", 1, n), lambda name, i: F.struct(name.alias("name"), F.get("values", i).alias("value"), i.alias("i")))
    firsts = F.filter(named, lambda x: F.array_position("header", x["name"]) == x["i"] + 1)
    record = F.when(F.col("distinct_names"), F.map_from_arrays(F.slice("header", 1, n), F.slice("values", 1, n))).otherwise(
        F.map_from_entries(F.transform(firsts, lambda x: F.struct(x["name"], x["value"])))
    )
    return computed_once(joined.select(
        "line_id", "file_name", "line_no", "received_at", "format",
        F.when(F.col("header").isNotNull(), record).alias("record"),
        "fields",
        F.size("header").alias("header_fields"),
    ))


def json_object(line: Column) -> Column:
    """The one complete JSON object that a line holds as ``map<string,string>``, else null.

    The line is read as the first of two array elements.  The second tells
    that the first ended where the line did.
    """
    end = F.create_map(F.lit("_end"), F.lit("1"))
    both = F.from_json(F.concat(F.lit("["), line, F.lit(',{"_end":"1"}]')), "array<map<string,string>>", JSON_OPTIONS)
    alone = (F.size(both) == 2) & (F.map_entries(F.get(both, F.lit(1))) == F.map_entries(end))
    return F.when(alone, F.get(both, F.lit(0)))


def _other_records(lines: DataFrame, kind: str, record: Column) -> DataFrame:
    chosen = clean_lines(lines).filter((F.col("format") == kind) & (F.col("line") != ""))
    return computed_once(chosen.select(
        "line_id", "file_name", "line_no", "received_at", "format",
        record.alias("record"),
        F.lit(None).cast("int").alias("fields"),
        F.lit(None).cast("int").alias("header_fields"),
    ))


def json_records(lines: DataFrame) -> DataFrame:
    """Non-blank lines of .jsonl files as ``record`` maps (null when not one JSON object)."""
    return _other_records(lines, "jsonl", json_object(F.col("line")))


def parse_value(v: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, converts-ok flag) for one text value.

    An empty or null value is null (and fine) outside text columns.
    """
    empty = v.isNull() | (v == "")
    if isinstance(dtype, T.StringType):
        return v, F.lit(True)
    if isinstance(dtype, T.LongType):
        ok_text = v.rlike(INTEGER)
        typed = F.when(ok_text, v.try_cast("bigint"))
    elif isinstance(dtype, T.IntegerType):
        ok_text = v.rlike(INTEGER)
        typed = F.when(ok_text, v.try_cast("int"))
    elif isinstance(dtype, T.DoubleType):
        ok_text = v.rlike(DECIMAL)
        typed = F.when(ok_text, v.try_cast("double"))
    elif isinstance(dtype, T.BooleanType):
        low = F.lower(v)
        typed = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    elif isinstance(dtype, T.DateType):
        typed = F.when(v.rlike(DATE), F.try_to_date(v, "yyyy-MM-dd"))
    elif isinstance(dtype, T.TimestampNTZType):
        valid = v.rlike(TIMESTAMP) & F.try_to_timestamp(v, F.lit(TIMESTAMP_FORMAT)).isNotNull()
        typed = F.when(valid, F.to_timestamp_ntz(v, F.lit(TIMESTAMP_FORMAT)))
    elif isinstance(dtype, T.TimestampType):
        typed = F.when(v.rlike(TIMESTAMP), F.try_to_timestamp(v, F.lit(TIMESTAMP_FORMAT)))
    else:
        raise TypeError(f"unsupported column type {dtype}")
    typed = F.when(~empty, typed)
    return typed, empty | typed.isNotNull()


def typed_record(
    record: Column, fields: Sequence[tuple[str, T.DataType]] = RECORD_FIELDS
) -> tuple[list[Column], Column, Column]:
    """(typed columns, all-keys-present flag, all-values-convert flag) of a record map.

    The per-column checks are gathered in an array and tested with
    ``array_contains`` rather than one long AND chain, so code generation can
    split them into separate methods.
    """
    typed, fines = [], []
    for name, dtype in fields:
        v = F.try_element_at(record, F.lit(name))
        value, fine = parse_value(v, dtype)
        typed.append(value.cast(dtype).alias(name))
        fines.append(fine)
    names = F.array(*[F.lit(name) for name, _ in fields])
    present = F.size(F.array_intersect(F.map_keys(record), names)) == len(fields)
    ok = ~F.array_contains(F.array(*fines), False)
    return typed, present, ok


def classify_records(records: DataFrame, fields: Sequence[tuple[str, T.DataType]] = RECORD_FIELDS) -> DataFrame:
    """Adds the typed record columns and ``reason`` (null for a valid record).

    Reasons, first that applies: ``unknown_format`` (a file that is neither
    .csv nor .jsonl), ``field_count`` (CSV line whose field count
    differs from its header's), ``not_json`` (not one complete JSON object),
    ``missing_field`` (a record column is absent), ``bad_value`` (a value
    does not convert to its column's type).
    """
    typed, present, ok = typed_record(F.col("record"), fields)
    reason = (
        F.when(F.col("format") == "unknown", F.lit("unknown_format"))
        .when((F.col("format") == "csv") & (F.col("header_fields").isNull() | (F.col("fields") != F.col("header_fields"))), F.lit("field_count"))
        .when((F.col("format") == "jsonl") & F.col("record").isNull(), F.lit("not_json"))
        .when(~present, F.lit("missing_field"))
        .when(~ok, F.lit("bad_value"))
    )
    return records.select(
        "line_id", "file_name", "line_no", "received_at", "format", reason.alias("reason"), *typed
    )


def parse_landing(lines: DataFrame) -> DataFrame:
    """Every non-blank, non-header line with its typed record and ``reason``."""
    unknown = _other_records(lines, "unknown", F.lit(None).cast("map<string,string>"))
    return classify_records(csv_records(lines).unionByName(json_records(lines)).unionByName(unknown))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """line_id, file_name, line_no and reason of every line that is not a valid record."""
    parsed = parse_landing(lines)
    return rows_where(parsed, F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason"
    )


def valid_records(lines: DataFrame) -> DataFrame:
    """Valid records with arrival metadata (line_id, file_name, line_no, received_at)."""
    return rows_where(parse_landing(lines), F.col("reason").isNull()).drop("reason", "format")


def jsonl_scan(lines: DataFrame) -> DataFrame:
    """One typed row per complete JSON object in .jsonl files, with its line_id.

    Missing keys and unconvertible values read as null; empty strings are
    null outside text columns.  Nothing is deduplicated.
    """
    parsed = json_records(lines).filter(F.col("record").isNotNull())
    typed, _, _ = typed_record(F.col("record"))
    return parsed.select("line_id", *typed)


# Inference ladder for CSV columns: first type that fits every non-null value.
_LADDER: list[tuple[str, T.DataType]] = [
    ("boolean", T.BooleanType()),
    ("int", T.IntegerType()),
    ("bigint", T.LongType()),
    ("double", T.DoubleType()),
    ("date", T.DateType()),
    ("timestamp", T.TimestampType()),
]


def csv_scan(lines: DataFrame) -> DataFrame:
    """Data lines of .csv files typed by inference over all files, with line_id.

    Empty fields are null.  Each column takes the first of boolean, int,
    bigint, double, date, timestamp that every non-null value converts to,
    else string (also when all values are null).  Inference is one
    aggregation pass: every value gets a bit mask of the types it fits and
    the masks are AND-ed per column, so only 30 small integers reach the
    driver.
    """
    recs = csv_records(lines)
    raw = {c: F.try_element_at(F.col("record"), F.lit(c)) for c in RECORD_COLUMNS}
    values = computed_once(
        recs.select("line_id", *[F.when(v != "", v).alias(c) for c, v in raw.items()])
    )
    masks = []
    for c in RECORD_COLUMNS:
        v = F.col(c)
        bits = F.lit(0)
        for i, (_, dtype) in enumerate(_LADDER):
            _, fine = parse_value(v, dtype)
            bits = bits + F.when(fine, F.lit(1 << i)).otherwise(F.lit(0))
        masks.append(F.bit_and(F.when(v.isNotNull(), bits)).alias(c))
    fits = values.agg(*masks).collect()[0].asDict()
    columns = []
    for c in RECORD_COLUMNS:
        mask = fits[c]
        chosen: T.DataType = T.StringType()
        if mask is not None:
            for i, (_, dtype) in enumerate(_LADDER):
                if mask & (1 << i):
                    chosen = dtype
                    break
        typed, _ = parse_value(F.col(c), chosen)
        columns.append(typed.cast(chosen).alias(c))
    return values.select("line_id", *columns)

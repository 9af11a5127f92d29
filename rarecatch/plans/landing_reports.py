"""Reports over the delivered landing files (CSV and JSON lines)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ingest import ingest_batch, quarantine_table, typed_table
from ..sources import landing
from ..sources.tables import RECORD_COLUMNS, RECORD_FIELDS, read_card_txns, read_landing_lines
from ..session import scratch_path


def csv_scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV files as one table: header names, inferred types, line_id."""
    return landing.csv_scan(read_landing_lines(spark, folder))


def jsonl_scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered JSON-lines files as one typed table, one row per JSON object."""
    return landing.jsonl_scan(read_landing_lines(spark, folder))


def malformed_landing_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines that cannot become a valid record, with the reason."""
    return landing.malformed_lines(read_landing_lines(spark, folder))


def ingest_landing_files(spark: SparkSession, lines: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Merge delivered lines into the typed table and quarantine under ``target``.

    Returns (typed table, quarantine) as committed after the merge.
    """
    table_root = os.path.join(target, "transactions")
    quarantine_root = os.path.join(target, "quarantine")
    ingest_batch(lines, table_root, quarantine_root)
    return typed_table(spark, table_root), quarantine_table(spark, quarantine_root)


def ingest_landing_files_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed transaction table built from the landing files, one row per txn_id.

    Without ``target`` the tables go to a fresh folder under the session's
    checkpoint folder.
    """
    root = target or scratch_path(spark, "ingest_landing")
    typed, _ = ingest_landing_files(spark, read_landing_lines(spark, folder), root)
    return typed


def union_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """card_txns rows (repeats kept) followed by every JSON-lines record, with a source tag."""
    history = read_card_txns(spark, folder).select(*RECORD_COLUMNS).withColumn("source", F.lit("card_txns"))
    delivered = landing.jsonl_scan(read_landing_lines(spark, folder)).select(*RECORD_COLUMNS).withColumn(
        "source", F.lit("landing")
    )
    return history.unionByName(delivered)


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements of what the reports above return.


def _typed_json_value(name: str, dtype) -> str:
    v = f"json_extract_string(line, '$.{name}')"
    if isinstance(dtype, T.StringType):
        return f"{v} AS {name}"
    if isinstance(dtype, T.LongType):
        conv = f"TRY_CAST({v} AS BIGINT)"
    elif isinstance(dtype, T.DoubleType):
        conv = f"TRY_CAST({v} AS DOUBLE)"
    elif isinstance(dtype, T.BooleanType):
        conv = f"CASE lower({v}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    elif isinstance(dtype, T.DateType):
        conv = f"CAST(TRY_STRPTIME({v}, '%Y-%m-%d') AS DATE)"
    else:
        conv = f"TRY_STRPTIME({v}, '%Y-%m-%dT%H:%M:%S')"
    return f"CASE WHEN {v} = '' THEN NULL ELSE {conv} END AS {name}"


JSON_OBJECT_LINES_SQL = """
    SELECT line_id, line FROM (
        SELECT line_id, regexp_replace(line, '\\r$', '') AS line FROM landing_lines
        WHERE file_name LIKE '%.jsonl')
    WHERE line <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
"""

JSONL_SCAN_SQL = (
    "SELECT line_id, "
    + ", ".join(_typed_json_value(n, t) for n, t in RECORD_FIELDS)
    + f" FROM ({JSON_OBJECT_LINES_SQL})"
)

UNION_ROWS_SQL = (
    f"SELECT {', '.join(RECORD_COLUMNS)}, 'card_txns' AS source FROM card_txns "
    f"UNION ALL SELECT {', '.join(RECORD_COLUMNS)}, 'landing' AS source FROM ({JSONL_SCAN_SQL})"
)

_INTEGER_RE = "[+-]?[0-9]+"
_DECIMAL_RE = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _convert_sql(v: str, dtype) -> tuple[str, str]:
    """(typed value, converts-ok) in DuckDB for one text value ``v``."""
    empty = f"({v} IS NULL OR {v} = '')"
    if isinstance(dtype, T.StringType):
        return v, "true"
    if isinstance(dtype, T.LongType):
        conv = f"CASE WHEN regexp_full_match({v}, '{_INTEGER_RE}') THEN TRY_CAST({v} AS BIGINT) END"
    elif isinstance(dtype, T.DoubleType):
        conv = f"CASE WHEN regexp_full_match({v}, '{_DECIMAL_RE}') THEN TRY_CAST({v} AS DOUBLE) END"
    elif isinstance(dtype, T.BooleanType):
        conv = f"CASE lower({v}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    elif isinstance(dtype, T.DateType):
        conv = (f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN CAST(TRY_STRPTIME({v}, '%Y-%m-%d') AS DATE) END")
    else:
        conv = (f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                f"THEN TRY_STRPTIME({v}, '%Y-%m-%dT%H:%M:%S') END")
    typed = f"CASE WHEN {empty} THEN NULL ELSE {conv} END"
    return typed, f"({empty} OR ({conv}) IS NOT NULL)"


def _unquoted_fields_sql(line: str) -> str:
    raw = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return (f"list_transform({raw}, lambda f: CASE WHEN length(f) >= 2 AND f[1] = '\"' AND f[-1] = '\"' "
            f"THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END)")


def _parsed_lines_sql() -> str:
    """Every non-blank, non-header landing line: raw values per record column, format and counts."""
    csv_values = ", ".join(
        f"CASE WHEN list_position(h.header, '{n}') > 0 AND list_position(h.header, '{n}') <= len(d.vals) "
        f"THEN d.vals[list_position(h.header, '{n}')] END AS v_{n}"
        for n in RECORD_COLUMNS
    )
    csv_present = " AND ".join(f"list_contains(h.header, '{n}')" for n in RECORD_COLUMNS)
    json_present = " AND ".join(f"list_contains(json_keys(j.line), '{n}')" for n in RECORD_COLUMNS)
    return f"""
        WITH l AS (SELECT line_id, file_name, line_no, received_at,
                          regexp_replace(line, '\\r$', '') AS line FROM landing_lines),
        h AS (SELECT file_name, {_unquoted_fields_sql('line')} AS header FROM l
              WHERE file_name LIKE '%.csv' AND line_no = 1),
        d AS (SELECT *, {_unquoted_fields_sql('line')} AS vals FROM l
              WHERE file_name LIKE '%.csv' AND line_no <> 1 AND line <> ''),
        jv AS (SELECT *, CASE WHEN json_valid(line) THEN line ELSE '0' END AS safe FROM l
               WHERE file_name LIKE '%.jsonl' AND line <> ''),
        j0 AS (SELECT * EXCLUDE (line, safe), json_type(safe) = 'OBJECT' AS is_object, safe FROM jv),
        j AS (SELECT * EXCLUDE (safe), CASE WHEN is_object THEN safe ELSE '{{}}' END AS line FROM j0)
        SELECT d.line_id, d.file_name, d.line_no, d.received_at, 'csv' AS format,
               h.header IS NULL OR len(d.vals) <> len(h.header) AS wrong_count,
               false AS not_object, coalesce({csv_present}, false) AS present, {csv_values}
        FROM d LEFT JOIN h ON d.file_name = h.file_name
        UNION ALL
        SELECT j.line_id, j.file_name, j.line_no, j.received_at, 'jsonl' AS format, false AS wrong_count,
               NOT j.is_object AS not_object,
               CASE WHEN j.is_object THEN {json_present} ELSE false END AS present,
               {", ".join(f"CASE WHEN j.is_object THEN json_extract_string(j.line, '$.{n}') END AS v_{n}" for n in RECORD_COLUMNS)}
        FROM j
    """


def _classified_sql() -> str:
    conversions = [_convert_sql(f"v_{n}", t) for n, t in RECORD_FIELDS]
    ok = " AND ".join(c[1] for c in conversions)
    typed = ", ".join(f"{c[0]} AS {n}" for c, n in zip(conversions, RECORD_COLUMNS))
    return f"""
        SELECT line_id, file_name, line_no, received_at,
               CASE WHEN wrong_count THEN 'field_count' WHEN not_object THEN 'not_json'
                    WHEN NOT present THEN 'missing_field' WHEN NOT ({ok}) THEN 'bad_value' END AS reason,
               {typed}
        FROM ({_parsed_lines_sql()})
    """


MALFORMED_LANDING_LINES_SQL = f"""
    SELECT line_id, file_name, line_no, reason FROM ({_classified_sql()}) WHERE reason IS NOT NULL
"""

INGEST_LANDING_FILES_SQL = f"""
    SELECT {', '.join(RECORD_COLUMNS)}, file_name AS source_file
    FROM ({_classified_sql()}) WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at, file_name, line_no) = 1
"""

# csv_scan infers its types from the data; on the delivered files the
# inference settles on these types, which the statement below spells out.
CSV_SCAN_TYPES_ON_FEED = {
    "txn_id": T.LongType(), "accountNumber": T.IntegerType(), "customerId": T.IntegerType(),
    "creditLimit": T.DoubleType(), "availableMoney": T.DoubleType(), "transactionDateTime": T.TimestampType(),
    "transactionAmount": T.DoubleType(), "posEntryMode": T.IntegerType(), "posConditionCode": T.IntegerType(),
    "accountOpenDate": T.DateType(), "dateOfLastAddressChange": T.DateType(), "cardCVV": T.IntegerType(),
    "enteredCVV": T.IntegerType(), "cardLast4Digits": T.IntegerType(), "currentBalance": T.DoubleType(),
    "cardPresent": T.BooleanType(), "expirationDateKeyInMatch": T.BooleanType(), "isFraud": T.BooleanType(),
}


def _csv_cell_sql(name: str) -> str:
    v = f"NULLIF(v_{name}, '')"
    dtype = CSV_SCAN_TYPES_ON_FEED.get(name, T.StringType())
    if isinstance(dtype, T.StringType):
        return f"{v} AS {name}"
    sql_type = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.DoubleType: "DOUBLE"}.get(type(dtype))
    if sql_type:
        return f"TRY_CAST({v} AS {sql_type}) AS {name}"
    if isinstance(dtype, T.BooleanType):
        return f"CASE lower({v}) WHEN 'true' THEN true WHEN 'false' THEN false END AS {name}"
    if isinstance(dtype, T.DateType):
        return f"CAST(TRY_STRPTIME({v}, '%Y-%m-%d') AS DATE) AS {name}"
    return f"TRY_STRPTIME({v}, '%Y-%m-%dT%H:%M:%S') AS {name}"


CSV_SCAN_SQL = f"""
    SELECT line_id, {", ".join(_csv_cell_sql(n) for n in RECORD_COLUMNS)}
    FROM ({_parsed_lines_sql()}) WHERE format = 'csv'
"""

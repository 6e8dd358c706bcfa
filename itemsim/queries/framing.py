"""Queries that normalise dump files and group their lines into records."""

from pyspark.sql import DataFrame, SparkSession

from itemsim.operators import framing
from itemsim.plans.intake import normalise_uploads
from itemsim.scratch import scratch_path
from itemsim.sources.tables import load_table, table_path

MAX_LINE_BYTES = 256

_LINES = """
    lines AS (
        SELECT *, row_number() OVER w - 1 AS n, sum((line_text = '')::INTEGER) OVER w AS gaps
        FROM dump_lines WINDOW w AS (PARTITION BY file_name ORDER BY byte_offset)),
    runs AS (
        SELECT file_name, min(byte_offset) AS byte_offset, count(*) AS n_lines, min(n) AS first_n, max(n) AS last_n,
               string_agg(line_text, chr(10) ORDER BY n) AS record_text
        FROM lines WHERE line_text <> '' GROUP BY file_name, gaps)"""


def dump_records_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Split each dump file into records delimited by empty lines."""
    return framing.blank_separated_records(load_table(spark, folder, "dump_lines"))


DUMP_RECORDS_FROM_LINES_SQL = f"""
    WITH {_LINES}
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS record_no,
           byte_offset, n_lines, record_text
    FROM runs"""


def fixed_line_records(spark: SparkSession, folder: str) -> DataFrame:
    """Split each dump file into 11-line records, regardless of content."""
    return framing.fixed_records(load_table(spark, folder, "dump_lines"))


FIXED_LINE_RECORDS_SQL = f"""
    WITH {_LINES}
    SELECT file_name, n // 11 + 1 AS record_no, min(byte_offset) AS byte_offset, count(*)::INTEGER AS n_lines,
           string_agg(line_text || chr(10), '' ORDER BY n) AS record_text
    FROM lines GROUP BY 1, 2"""


def capped_line_records(spark: SparkSession, folder: str) -> DataFrame:
    """Build 11-line records with lines truncated to `MAX_LINE_BYTES`, counting truncated lines and dropped bytes."""
    records = framing.fixed_records(
        load_table(spark, folder, "dump_lines"), max_line_bytes=MAX_LINE_BYTES
    )
    return records.drop("byte_offset", "n_lines")


CAPPED_LINE_RECORDS_SQL = f"""
    WITH {_LINES},
    shortened AS (
        SELECT *, left(line_text, list_max(list_filter(
                   range({MAX_LINE_BYTES + 1}), lambda i: strlen(left(line_text, i)) <= {MAX_LINE_BYTES}))) AS kept
        FROM lines)
    SELECT file_name, n // 11 + 1 AS record_no, string_agg(kept || chr(10), '' ORDER BY n) AS record_text,
           count(*) FILTER (kept <> line_text)::INTEGER AS n_cut,
           sum(strlen(line_text) - strlen(kept))::BIGINT AS bytes_dropped
    FROM shortened GROUP BY 1, 2"""


def dump_framing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per file, whether fixed 11-line framing would split reviews, and the first misaligned offset."""
    return framing.audit_framing(load_table(spark, folder, "dump_lines"))


DUMP_FRAMING_AUDIT_SQL = f"""
    WITH {_LINES}
    SELECT file_name, total AS n_lines, count(first_n) AS n_records,
           count(*) FILTER (runs.n_lines <> 10) AS n_irregular, count(*) FILTER (first_n % 11 <> 0) AS n_misaligned,
           count(*) FILTER (first_n // 11 <> last_n // 11) AS n_torn,
           min(byte_offset) FILTER (first_n % 11 <> 0) AS first_misaligned_offset
    FROM (SELECT file_name, count(*) AS total FROM lines GROUP BY 1) LEFT JOIN runs USING (file_name) GROUP BY 1, 2"""


def dump_files_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise each uploaded file to LF line endings, and count its original line endings, lines and records."""
    return normalise_uploads(
        spark, table_path(folder, "dump_files"), scratch_path(spark, "uploads")
    )


DUMP_FILES_NORMALISE_SQL = r"""
    WITH files AS (
        SELECT file_name, regexp_extract_all(coalesce(file_text, ''), '\r\n|\r|\n') AS endings,
               list_transform(regexp_extract_all(coalesce(file_text, ''), '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+'),
                              lambda line: rtrim(line, chr(13) || chr(10)) || chr(10)) AS lines
        FROM dump_files)
    SELECT file_name, len(list_filter(endings, lambda e: e = chr(10))) AS n_lf,
           len(list_filter(endings, lambda e: strlen(e) = 2)) AS n_crlf,
           len(list_filter(endings, lambda e: e = chr(13))) AS n_cr, len(lines) AS n_lines,
           len(list_filter(lines, lambda line, i: line <> chr(10) AND (i = 1 OR lines[i - 1] = chr(10)))) AS n_records,
           coalesce(array_to_string(lines, ''), '') AS clean_text
    FROM files"""

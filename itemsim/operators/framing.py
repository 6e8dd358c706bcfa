"""Split dump files into records, at empty lines or by a fixed number of lines.

Input rows are (file_name, byte_offset, line_text) in any order. Files are processed in byte-range chunks: window
functions run within each chunk, and one summary row per chunk provides running totals across the file. Records are
assembled within their chunk's partition, so only the lines at chunk boundaries are shuffled a second time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemsim.functions.text import (
    count_occurrences,
    normalise_line_endings,
    truncate_to_bytes,
)

LINES_PER_REVIEW = 11
CHUNK_BYTES = 4 << 20


def with_line_positions(lines: DataFrame) -> DataFrame:
    """Add `chunk`, `line_index` (0-based within the file) and `run_no` (1-based run of non-empty lines)."""
    chunk_window = Window.partitionBy("file_name", "chunk").orderBy("byte_offset")
    file_window = Window.partitionBy("file_name").orderBy("chunk")
    chunked = lines.selectExpr(
        "*", f"byte_offset div {CHUNK_BYTES} AS chunk", "line_text <> '' AS filled"
    )
    flagged = chunked.withColumn(
        "opens", F.col("filled") & ~F.lag("filled", 1, False).over(chunk_window)
    )
    chunk_stats = flagged.groupBy("file_name", "chunk").agg(
        F.count("*").alias("n_lines"),
        F.count_if("opens").alias("n_runs"),
        F.min_by("filled", "byte_offset").alias("starts_filled"),
        F.max_by("filled", "byte_offset").alias("ends_filled"),
    )
    continues_run = F.col("starts_filled") & F.lag("ends_filled", 1, False).over(
        file_window
    )
    chunk_offsets = chunk_stats.withColumn(
        "n_new_runs", F.col("n_runs") - continues_run.cast("int")
    ).select(
        "file_name",
        "chunk",
        (F.sum("n_lines").over(file_window) - F.col("n_lines")).alias("lines_before"),
        (F.sum("n_new_runs").over(file_window) - F.col("n_runs")).alias("runs_before"),
    )
    numbered = flagged.withColumns(
        {
            "nth_line": F.row_number().over(chunk_window),
            "nth_run": F.count_if("opens").over(chunk_window),
        }
    )
    position_exprs = (
        "lines_before + nth_line - 1 AS line_index",
        "runs_before + nth_run AS run_no",
    )
    return numbered.join(chunk_offsets, ["file_name", "chunk"], "left").selectExpr(
        *lines.columns, "chunk", "filled", *position_exprs
    )


def blank_separated_records(lines: DataFrame) -> DataFrame:
    """Return one record per run of non-empty lines, joined by LF. Whitespace-only lines count as non-empty."""
    return _aggregate_by_record(
        with_line_positions(lines)
        .filter("filled")
        .withColumnRenamed("run_no", "record_no"),
        F.min("byte_offset").alias("byte_offset"),
        F.count("*").alias("n_lines"),
        _concat_lines().alias("record_text"),
    )


def raw_records(lines: DataFrame) -> DataFrame:
    """Return (file_name, start_byte, first_line, record_text) for each run of non-empty lines.

    Requires an `ending` column. The original text is preserved, except for each record's final line ending.
    """
    non_empty_lines = (
        with_line_positions(lines)
        .filter("filled")
        .withColumn("line_text", F.concat("line_text", "ending"))
    )
    runs = _aggregate_by_record(
        non_empty_lines.withColumnRenamed("run_no", "record_no"),
        F.min("byte_offset").alias("start_byte"),
        (F.min("line_index") + 1).alias("first_line"),
        _concat_lines(separator="").cast("binary").alias("bytes"),
        F.max_by(F.length("ending"), "byte_offset").alias("n_closing"),
    )
    record_text_sql = (
        "STRING(substr(bytes, 1, length(bytes) - n_closing)) AS record_text"
    )
    return runs.selectExpr("file_name", "start_byte", "first_line", record_text_sql)


def fixed_records(
    lines: DataFrame,
    lines_per_record: int = LINES_PER_REVIEW,
    max_line_bytes: int | None = None,
) -> DataFrame:
    """Return one record per `lines_per_record` lines, each terminated by LF. A file's last record may be shorter.

    If `max_line_bytes` is set, longer lines are truncated before the shuffle, and `n_cut` and `bytes_dropped`
    report the number of truncated lines and dropped bytes per record.
    """
    if lines_per_record < 1 or (max_line_bytes is not None and max_line_bytes < 1):
        raise ValueError("lines_per_record and max_line_bytes must be at least 1")
    agg_exprs = [
        F.min("byte_offset").alias("byte_offset"),
        F.count("*").cast("int").alias("n_lines"),
        F.concat(_concat_lines(), F.lit("\n")).alias("record_text"),
    ]
    if max_line_bytes is not None:
        lines = lines.withColumn(
            "kept", truncate_to_bytes("line_text", max_line_bytes)
        ).selectExpr(
            "file_name",
            "byte_offset",
            "octet_length(line_text) - octet_length(kept) AS lost",
            "kept AS line_text",
        )
        agg_exprs += [
            F.count_if(F.col("lost") > 0).cast("int").alias("n_cut"),
            F.sum("lost").alias("bytes_dropped"),
        ]
    record_no = F.expr(f"line_index div {lines_per_record} + 1")
    return _aggregate_by_record(
        with_line_positions(lines).withColumn("record_no", record_no), *agg_exprs
    )


def audit_framing(
    lines: DataFrame, lines_per_record: int = LINES_PER_REVIEW
) -> DataFrame:
    """Count records per file that have an irregular length, are misaligned with fixed boundaries, or span one."""
    runs = (
        with_line_positions(lines)
        .groupBy("file_name", "run_no", "filled")
        .agg(
            F.count("*").alias("n"),
            F.min("line_index").alias("start"),
            F.min("byte_offset").alias("byte_offset"),
        )
    )
    is_record = F.col("filled")
    n_lines = F.col("n")
    frame_offset = F.col("start") % lines_per_record
    is_misaligned = is_record & (frame_offset > 0)
    return runs.groupBy("file_name").agg(
        F.sum(n_lines).alias("n_lines"),
        F.count_if(is_record).alias("n_records"),
        F.count_if(is_record & (n_lines != lines_per_record - 1)).alias("n_irregular"),
        F.count_if(is_misaligned).alias("n_misaligned"),
        F.count_if(is_record & (frame_offset + n_lines > lines_per_record)).alias(
            "n_torn"
        ),
        F.min(F.when(is_misaligned, F.col("byte_offset"))).alias(
            "first_misaligned_offset"
        ),
    )


def normalise_files(files: DataFrame) -> DataFrame:
    """Normalise (file_name, file_text) so every line ends in one LF, and count line endings, lines and records."""
    texts = files.selectExpr("file_name", "coalesce(file_text, '') AS raw").select(
        "file_name",
        count_occurrences("raw", "\n").alias("line_feeds"),
        count_occurrences("raw", "\r").alias("returns"),
        count_occurrences("raw", "\r\n").alias("n_crlf"),
        normalise_line_endings("raw").alias("unified"),
    )
    return texts.selectExpr(
        "*", r"IF(unified = '' OR endswith(unified, '\n'), '', '\n') AS closing"
    ).selectExpr(
        "file_name",
        "line_feeds - n_crlf AS n_lf",
        "n_crlf",
        "returns - n_crlf AS n_cr",
        "line_feeds + returns - n_crlf + length(closing) AS n_lines",
        r"BIGINT(regexp_count(concat('\n\n', unified), '\n\n[^\n]')) AS n_records",
        "concat(unified, closing) AS clean_text",
    )


def _aggregate_by_record(positioned_lines: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate positioned lines by file and `record_no`. Only a chunk's first and last records can span chunks."""
    record_no = F.col("record_no")
    chunk_window = Window.partitionBy("file_name", "chunk")
    is_boundary_record = record_no.isin(
        F.min(record_no).over(chunk_window), F.max(record_no).over(chunk_window)
    )
    flagged = positioned_lines.withColumn(
        "is_inner", is_boundary_record.eqNullSafe(False)
    )
    inner_records = (
        flagged.filter("is_inner")
        .groupBy("file_name", "chunk", "record_no")
        .agg(*agg_exprs)
        .drop("chunk")
    )
    return inner_records.union(
        flagged.filter("NOT is_inner").groupBy("file_name", "record_no").agg(*agg_exprs)
    )


def _concat_lines(separator: str = "\n") -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("byte_offset", "line_text")))["line_text"],
        separator,
    )

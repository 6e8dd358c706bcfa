"""Jobs that clean, validate and load raw inputs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from itemsim.operators import dictionary, framing
from itemsim.operators.ratings import (
    invalid_lines,
    parse_rating_lines,
    select_valid_ratings,
)
from itemsim.operators.reviews import (
    STANDARD_FIELDS,
    extract_fields,
    parse_reviews,
    select_quarantine_rows,
)
from itemsim.scratch import materialise
from itemsim.sources.dumps import to_dump_text, read_records
from itemsim.sources.folders import publishing, read_back, write_parts
from itemsim.sources.text import read_dump_lines, read_numbered_lines, read_whole_files


class MalformedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


def fail_on_rejects(rejects: DataFrame) -> None:
    """Raise `MalformedInputError` with an example row if `rejects` is not empty."""
    example = rejects.first()
    if example is not None:
        raise MalformedInputError(f"malformed input, for example {example.asDict()}")


def normalise_uploads(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Normalise line endings to LF in a file, folder or glob of small dump files.

    Writes `dump` (the text, with a blank line between files) and the `files` table (per-file counts and cleaned text).
    Each file is read as a single row. Large files can skip this step, as every job accepts any line ending.
    """
    with publishing(spark, output) as staging:
        cleaned = framing.normalise_files(read_whole_files(spark, files))
        write_parts(staging, files=cleaned)
        non_empty_files = read_back(cleaned, f"{staging}/files").filter("n_lines > 0")
        write_parts(staging, dump=non_empty_files.selectExpr("clean_text AS value"))
    return read_back(cleaned, f"{output}/files")


def export_dump(spark: SparkSession, records: str, output: str) -> None:
    """Export a table of review records as text files under `dump`."""
    with publishing(spark, output) as staging:
        write_parts(staging, dump=to_dump_text(read_records(spark, records)))


def cut_fixed_records(
    spark: SparkSession,
    files: str,
    output: str,
    lines_per_record: int = framing.LINES_PER_REVIEW,
    max_line_bytes: int | None = None,
) -> DataFrame:
    """Split text files into `records` with a fixed number of lines, optionally truncating long lines."""
    with publishing(spark, output) as staging:
        records = framing.fixed_records(
            read_dump_lines(spark, files), lines_per_record, max_line_bytes
        )
        write_parts(staging, records=records)
    return read_back(records, f"{output}/records")


def extract_reviews(
    spark: SparkSession,
    dump: str,
    output: str,
    fields: Mapping[str, str] = STANDARD_FIELDS,
) -> DataFrame:
    """Parse every record into the `reviews` table, with one column per (name, tag) entry in `fields`, in order."""
    with publishing(spark, output) as staging:
        reviews = read_records(spark, dump, partial(extract_fields, fields=fields))
        write_parts(staging, reviews=reviews)
    return read_back(reviews, f"{output}/reviews")


def screen_reviews(
    spark: SparkSession, dump: str, output: str, strict: bool = False
) -> DataFrame:
    """Write records that are dropped or invalid as model input to `quarantine`, with their text and reason.

    With `strict`, any rejected record other than an anonymous review fails the job.
    """
    with publishing(spark, output) as staging:
        reviews = read_records(
            spark, dump, partial(parse_reviews, keep_anonymous_text=True)
        )
        rejects = select_quarantine_rows(reviews, "reason IS NOT NULL")
        write_parts(staging, quarantine=rejects)
        if strict:
            fail_on_rejects(
                read_back(rejects, f"{staging}/quarantine")
                .filter("reason <> 'anonymous'")
                .drop("record_text")
            )
    return read_back(rejects, f"{output}/quarantine")


def load_ratings(
    spark: SparkSession, ratings: str, output: str, strict: bool = False
) -> DataFrame:
    """Load a ratings file into the typed `ratings` table and return each line's validation result.

    Invalid lines are written to `quarantine` with their text; with `strict`, any invalid line fails the job.
    """
    with publishing(spark, output) as staging:
        lines = materialise(parse_rating_lines(read_numbered_lines(spark, ratings)))
        if strict:
            fail_on_rejects(invalid_lines(lines))
        write_parts(
            staging,
            ratings=select_valid_ratings(lines),
            quarantine=invalid_lines(lines),
        )
    return lines.drop("file_name", "line_text")


def load_dictionary(
    spark: SparkSession, dictionary_file: str, output: str
) -> DataFrame:
    """Load a dictionary file into the `by_id` and `by_hash` lookup tables.

    Returns the lines, flagging those retained after deduplication. Invalid lines are written to `quarantine`.
    """
    with publishing(spark, output) as staging:
        lines = materialise(
            dictionary.parse_dictionary_lines(
                read_numbered_lines(spark, dictionary_file)
            )
        )
        lookups = dictionary.from_lines(lines)
        write_parts(
            staging,
            by_id=lookups.by_id,
            by_hash=lookups.by_hash,
            quarantine=invalid_lines(lines),
        )
    return dictionary.flag_latest_lines(lines)

"""Expressions for line ending normalisation, byte-length truncation and strict number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from itemsim.functions.columns import as_column

_MAX_UTF8_BYTES = 4
_UTF8_CONTINUATION_BYTES = b"\x80", b"\xbf"


def normalise_line_endings(text: Column | str) -> Column:
    """Convert CRLF and lone CR line endings to LF."""
    return F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )


def split_paragraphs(text: Column | str) -> Column:
    """Split text on empty lines into an array of paragraphs with LF line endings."""
    text = as_column(text)
    paragraphs = F.split(F.btrim(normalise_line_endings(text), F.lit("\n")), "\n\n+")
    # Most texts are already a single paragraph, and these checks cost a tenth as much as splitting.
    needs_split = (
        text.contains("\r")
        | text.contains("\n\n")
        | text.startswith("\n")
        | text.endswith("\n")
    )
    return F.array_remove(
        F.when(needs_split, paragraphs).when(text.isNotNull(), F.array(text)), ""
    )


def count_occurrences(text: Column | str, substring: str) -> Column:
    """Count the occurrences of a literal substring in the text."""
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return (removed_bytes / len(substring.encode())).cast("bigint")


def truncate_to_bytes(text: Column | str, max_bytes: int) -> Column:
    """Truncate text to at most `max_bytes` bytes of UTF-8 without splitting a code point."""
    text = as_column(text)
    encoded = text.cast("binary")
    boundaries = [
        F.when(
            ~F.substring(encoded, n_bytes + 1, 1).between(*_UTF8_CONTINUATION_BYTES),
            n_bytes,
        )
        for n_bytes in range(max_bytes, max(max_bytes - _MAX_UTF8_BYTES, -1), -1)
    ]
    truncated = F.substring(encoded, 1, F.coalesce(*boundaries)).cast("string")
    return F.when(F.octet_length(text) <= max_bytes, text).otherwise(truncated)


def parse_strict_integer(text: Column | str) -> Column:
    """Parse digits with an optional sign and surrounding spaces as a 32-bit integer; return null for anything else."""
    text = as_column(text)
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def parse_strict_decimal(text: Column | str) -> Column:
    """Parse digits with an optional sign and fraction as a double; return null for exponents, NaN and anything else."""
    text = as_column(text)
    return F.when(
        text.rlike(r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"), text.try_cast("double")
    )

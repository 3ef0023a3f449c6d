"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader maps columns by position and requires a single schema per read. Each downloaded
file has its own header, so files are parsed here and their fields are resolved by name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUOTED_TEXT_PATTERN = r'(?<=")(?:[^"]++|"")*+(?=",)'
_UNQUOTED_TEXT_PATTERN = r'(?<!")[^,]*+'
_FIELD_PATTERN = f'"?({_UNQUOTED_TEXT_PATTERN}|{_QUOTED_TEXT_PATTERN})"?,'
_COUNT_PATTERN = r"\A[0-9]{1,9}\z"
_DECIMAL_PATTERN = r"\A[0-9]+(?:\.[0-9]+)?\z"
_DAY_FIRST_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?:[0-9]{2}|(?!0000)[0-9]{4})\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_lines(body: Column) -> Column:
    """Split a file body on LF or CRLF. The result ends with one or more empty strings."""
    terminated_body = F.concat(body, F.lit("\n"))
    return F.split(F.replace(terminated_body, F.lit("\r\n"), F.lit("\n")), "\n")


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Inner quotes remain escaped (doubled)."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def parse_header(body: Column, line_no: int) -> Column:
    """Return the fields of a header line, ignoring any byte-order mark, or null if the line is missing."""
    head = F.regexp_replace(
        F.substring_index(body, "\n", line_no + 1), r"\A\uFEFF|\r?\n?\z", ""
    )
    return F.transform(
        split_fields(F.get(F.split(head, r"\r?\n"), line_no - 1)), _unescape
    )


def records(files_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each ``body`` into one row per line with ``keep_cols``, ``line_no``, ``is_blank`` and ``fields``.

    ``fields`` holds the line's fields at the file's ``positions``, in that order, with null for any
    missing field. A null body produces one row of nulls.
    """

    def select_by_position(fields: Column) -> Column:
        return F.transform("positions", lambda position: F.get(fields, position))

    # Use a generator expression so the line is split once, not again in every downstream filter.
    fields = F.explode_outer(
        F.transform(F.array(split_fields(F.col("line"))), select_by_position)
    )
    indexed_lines = F.posexplode_outer(split_lines(F.col("body"))).alias(
        "index", "line"
    )
    return files_df.select(*keep_cols, "positions", indexed_lines).select(
        *keep_cols,
        (F.col("index") + 1).alias("line_no"),
        (F.col("line") == "").alias("is_blank"),
        fields.alias("fields"),
    )


def header_index(header: Column | str, name: str) -> Column:
    """Return the 0-based index of the first header field with this name, or -1 if there is none."""
    return F.array_position(header, name).cast("int") - 1


def parse_text(field: Column) -> Column:
    """Return the unescaped, untrimmed text of a field, or null if it is empty."""
    return F.when(field != "", _unescape(field))


def parse_count(text: Column) -> Column:
    """Parse one to nine digits as an integer; return null for anything else."""
    return F.when(text.rlike(_COUNT_PATTERN), text.cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional fractional part as a double; return null for anything else."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.cast("double"))


def parse_match_date(text: Column) -> Column:
    """Parse ``d/m/yyyy``, ``d/m/yy`` (20yy) or ``yyyy-mm-dd`` as a date; return null for anything else."""
    year = F.lpad(F.substring_index(text, "/", -1), 4, "20")
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    day = F.substring_index(text, "/", 1)
    return (
        F.when(text.rlike(_DAY_FIRST_DATE_PATTERN), F.concat_ws("-", year, month, day))
        .when(text.rlike(_ISO_DATE_PATTERN), text)
        .try_cast("date")
    )


def _unescape(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))


PARSERS = {
    "string": parse_text,
    "int": parse_count,
    "double": parse_decimal,
    "date": parse_match_date,
}

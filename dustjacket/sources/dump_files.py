"""Read and write the catalog dump: five tab-separated fields per line, the last a JSON payload.

Fields are unquoted and each record is one line, so files of any size are splittable. Characters
that cannot appear in a field are encoded as the ASCII escape character followed by a letter.
Valid JSON never contains a raw escape character, so externally produced dumps are read unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, replace, when

from dustjacket.functions.text import calendar_date, revision_number
from dustjacket.sources.tables import SCHEMAS

DUMP_COLUMNS = ("record_type", "record_key", "revision", "last_modified", "json_column")

_CSV_OPTIONS = {
    "sep": "\t",
    "quote": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ESCAPE = "\x1b"
_ESCAPE_CODES = {_ESCAPE: "e", "\t": "t", "\n": "n", "\r": "r", "\0": "0"}
# Prefix for lines that would otherwise be treated as blank or as a comment. Stripped on read.
_ESCAPE_SENTINEL = _ESCAPE + "-"


def write_dump(dump: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write dump rows to a new directory, with a header line in each file."""
    fields = {name: _escape(col(name).cast("string")) for name in DUMP_COLUMNS}
    is_blank = concat_ws("", *DUMP_COLUMNS).rlike(r"\A[\x00-\x20]*+\z")
    prefixed = concat_ws("", lit(_ESCAPE_SENTINEL), fields["record_type"])
    fields["record_type"] = when(
        is_blank | col("record_type").startswith("#"), prefixed
    ).otherwise(fields["record_type"])
    writer = dump.withColumns(fields).write.options(
        **_CSV_OPTIONS, header=True, emptyValue=""
    )
    writer.save(path, format="csv", partitionBy=partition_by)


def read_dump(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read dump files as five string columns. Empty and missing fields are null.

    If ``header`` is true, the first line of each file is skipped.
    """
    reader = spark.read.schema(SCHEMAS["edition_dump"]).options(
        **_CSV_OPTIONS, header=header
    )
    return _unescape_fields(reader.csv(path))


def stream_dump(
    spark: SparkSession, path: str, header: bool = True, **options
) -> DataFrame:
    """Stream dump files from a directory and its subdirectories, parsed as in ``read_dump``."""
    reader = spark.readStream.schema(SCHEMAS["edition_dump"])
    reader = reader.options(
        **_CSV_OPTIONS, header=header, recursiveFileLookup=True, **options
    )
    return _unescape_fields(reader.csv(path))


def cast_envelope_columns(dump: DataFrame) -> DataFrame:
    """Cast ``revision`` to an integer and ``last_modified`` to a date, or to null if invalid."""
    return dump.withColumns(
        {
            "revision": revision_number("revision"),
            "last_modified": calendar_date("last_modified"),
        }
    )


def _escape(field: Column) -> Column:
    for char, code in _ESCAPE_CODES.items():
        field = replace(field, lit(char), lit(_ESCAPE + code))
    return field


def _unescape(field: Column) -> Column:
    unescaped = replace(field, lit(_ESCAPE_SENTINEL), lit(""))
    for char, code in reversed(_ESCAPE_CODES.items()):
        unescaped = replace(unescaped, lit(_ESCAPE + code), lit(char))
    return when(~field.contains(_ESCAPE), field).when(
        field != _ESCAPE_SENTINEL, unescaped
    )


def _unescape_fields(df: DataFrame) -> DataFrame:
    return df.select(*(_unescape(col(name)).alias(name) for name in DUMP_COLUMNS))

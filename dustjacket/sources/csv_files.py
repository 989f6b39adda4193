"""CSV reader and writer with lossless round trips.

Line breaks, quotes, backslashes and surrounding whitespace are preserved. Nulls are written as
empty fields and empty strings as ``""``, so they stay distinct and no ordinary string is reserved
as a null marker.

Fields may contain line breaks, so files are not splittable across read tasks. The writer limits
file size to compensate.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

ROWS_PER_FILE = 65_536
# Lower limit for rows that contain a vector, which takes about 6 KB as text.
VECTORS_PER_FILE = 4096

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to the NUL character, which is then dropped from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads an empty field as the null marker, and any field equal to the marker as null. With
# the default marker (the empty string), a quoted "" would also be read as null.
_NULL_MARKER = "\0\0null\0\0"


def write_csv(
    df: DataFrame,
    path: str,
    shards: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Write CSV files with headers and return the row count. Fails if the path exists.

    If ``shards`` is set, rows are repartitioned evenly into that many files, omitting empty ones.
    Otherwise, each file is limited to ``rows_per_file`` rows.
    """
    options = dict(_CSV_OPTIONS)
    if shards is None:
        options["maxRecordsPerFile"] = rows_per_file
    else:
        df = df.repartition(shards)
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.options(**options).csv(path)
    return observation.get["rows"]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV files with headers.

    If ``schema`` is given, its column names must match the headers. Otherwise, all columns are
    strings unless ``infer_types`` is set. Schema inference takes an extra pass over the data and
    converts digit strings such as ISBNs to numbers.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue=_NULL_MARKER)
    return reader.csv(path, schema=schema, inferSchema=infer_types, enforceSchema=False)

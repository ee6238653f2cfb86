"""CSV input and output with standard quoting.

Fields holding a comma, quote or line break are quoted with inner quotes
doubled; surrounding spaces are kept; an unquoted empty field is null and a
quoted empty field is ''. Arrays travel as JSON text, since CSV has no array
type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from marquee.sources.tables import SCHEMAS, ddl

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# an unquoted empty field reads as a value that no text holds, so that only it is null
_READ_OPTIONS = {**_OPTIONS, "nullValue": "\0", "emptyValue": "", "mode": "FAILFAST"}


def read_csv(spark: SparkSession, path: str, schema: str, line_breaks: bool = True) -> DataFrame:
    """Read CSV with a header and an explicit schema; no type inference.

    Files whose fields hold no ``line_breaks`` are split over many tasks.
    """
    return spark.read.options(**_READ_OPTIONS, multiLine=line_breaks).schema(schema).csv(path)


def read_titles_csv(spark: SparkSession, path: str, typed: bool = True) -> DataFrame:
    """The catalog CSV, typed, or with every column as text (``typed=False``)."""
    if typed:
        return read_csv(spark, path, ddl("titles"))
    return read_csv(spark, path, ", ".join(f"`{c}` string" for c, _ in SCHEMAS["titles"]))


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, ddl("ratings"), line_breaks=False)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header; arrays as JSON.

    ``single_file`` funnels the last stage through one task; use it only for
    small outputs.
    """
    cols = [
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ]
    out = df.select(*cols)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a ``write_csv`` output with the schema of ``like``; arrays parsed."""
    fields = like.schema.fields
    text = ", ".join(
        f"`{f.name}` {'string' if isinstance(f.dataType, ArrayType) else f.dataType.simpleString()}" for f in fields
    )
    df = read_csv(spark, path, text)
    return df.select(*[
        F.from_json(F.col(f.name), f.dataType).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
        for f in fields
    ])

"""The headed CSV exchange format, written and read back without loss.

Spark's CSV defaults lose information: doubled quotes, embedded line breaks, edge
blanks and the difference between null and the empty string. These options keep
all of them; reading binds columns by header name, so the column order in the file
does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
}
_WRITE = {**_COMMON, "emptyValue": '""', "quoteAll": "false", "ignoreLeadingWhiteSpace": "false",
          "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}
# On read, an unquoted empty field (a null) parses to the NUL placeholder and a quoted
# empty field to the empty string, so the two stay apart.
_READ = {**_COMMON, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
         "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST", "enforceSchema": "false"}

# Cells may hold line breaks, so a file is read by one task as a whole; this bounds its size.
ROWS_PER_FILE = 50_000

# Texts that spreadsheets and data-frame tools write for a missing value.
MISSING_WORDS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
                 "NULL", "NaN", "None", "n/a", "nan", "null"]


def write_csv(df: DataFrame, path: str, sort_by: list | None = None,
              drop: list | None = None, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Writes a headed CSV folder; ``sort_by`` keeps rows in that order across files.

    ``drop`` names columns used only for sorting and left out of the file.
    Doubles are written as their shortest exact text (17 significant digits at
    most), so a value read back is the same double. No file holds more than
    ``rows_per_file`` rows.
    """
    out = df.select(*[F.col(f.name).cast("string").alias(f.name) if f.dataType.typeName() == "double"
                      else F.col(f.name) for f in df.schema.fields])
    if sort_by:
        out = out.orderBy(*sort_by)
    if drop:
        out = out.drop(*drop)
    out.write.mode("overwrite").options(**_WRITE, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, missing: Sequence[str] = ()) -> DataFrame:
    """Reads a headed CSV folder, binding columns by header name to ``schema``.

    Every column is read as text under its header name, then cast by name, so a
    file with its columns in another order gives the same rows. A cell whose whole text is
    one of ``missing`` (for example ``MISSING_WORDS``) is null, whatever its column.
    """
    header = spark.read.options(**_READ).csv(path).columns
    as_text = StructType([StructField(name, StringType(), True) for name in header])
    raw = spark.read.options(**_READ).schema(as_text).csv(path)
    if missing:
        raw = raw.select(*[F.when(~F.col(c).isin(*missing), F.col(c)).alias(c) for c in header])
    return raw.select(*[F.col(f.name) if isinstance(f.dataType, StringType)
                        else F.col(f.name).try_cast(f.dataType).alias(f.name)
                        for f in schema.fields])

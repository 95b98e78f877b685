"""Lossless CSV I/O: UTF-8 with a header, an empty field for null and ``""`` for an empty string."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderloom.model.declarations import Table

# Quoted fields can contain line breaks, so the files are not splittable. This caps the size of a read task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as CSV files to ``folder``, which must not already exist."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(folder)


def read_csv(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read CSV files with the declared schema, failing on a mismatched header or malformed record."""
    # Spark reads every field that equals nullValue as null, even a quoted one. A random sentinel that
    # appears in no file ensures that only unquoted empty fields become null.
    reader = spark.read.schema(table.schema).options(**_CSV_OPTIONS)
    return reader.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(
        folder,
        nullValue=uuid4().hex,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
    )

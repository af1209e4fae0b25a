"""CSV input and output.

Three ways in:

* :func:`read_raw_csv` -- Spark's defaults: no header handling, no inference,
  every column text and named ``_c0``, ``_c1``, ...
* :func:`read_csv` -- a header and a declared schema; empty strings and nulls
  stay distinct.
* :func:`parse_csv_lines` -- records that are already rows of a table
  (``file, line_no, line``), validated against a declared schema with
  malformed records dropped. This is the reliable form of ``DROPMALFORMED``:
  the file reader only validates the columns a query happens to read, so the
  number of rows it keeps depends on the projection. Parsing the whole line
  with ``from_csv`` and a corrupt-record column judges every field every time.

and one way out, :func:`write_csv`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps keep microseconds when they go through CSV text.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Read-side null marker. Spark maps an unquoted empty field to the null marker
# and a quoted empty field ("") to the empty value; with the default marker
# (the empty string) both become null. Marking nulls with a character that
# does not occur in text keeps '' as an empty string and ',,' as null.
NULL_MARKER = "\u0000"

# A number field, as the JVM reads it: an optional sign, then a decimal number (perhaps
# with an exponent), a hexadecimal one (0x1p3), either perhaps with a type letter at its
# end, NaN or Infinity; white space may surround it. The short Inf has neither plus nor
# white space. An empty field is null.
NUMBER_PATTERN = (r"^\s*[+-]?(NaN|Infinity"
                  r"|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
                  r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[dDfF]?)\s*$"
                  r"|^-?Inf$")
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"

_CORRUPT = "_corrupt_record"


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with Spark's defaults: no header, no inference, all text.

    A header line is an ordinary row, and an empty field is null.
    """
    return spark.read.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType | None = None,
             header: bool = True, sep: str = ",",
             keep_empty_strings: bool = True, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header against a declared schema.

    Fields are taken as written: surrounding white space is kept, an empty
    field is null and a quoted empty field is the empty string (unless
    ``keep_empty_strings`` is false). Quotes are escaped by doubling, as in
    RFC 4180; a quoted field may hold line breaks, so a file is read by one task.
    Where no field holds any, turn ``multi_line`` off, and many tasks share a large file.
    Without a schema the types are inferred, which costs an extra
    pass over the input.
    """
    reader = (spark.read
              .option("header", header)
              .option("multiLine", multi_line)
              .option("sep", sep)
              .option("quote", '"')
              .option("escape", '"')
              .option("mode", "PERMISSIVE")
              .option("timestampFormat", TIMESTAMP_FORMAT))
    if keep_empty_strings:
        reader = reader.option("nullValue", NULL_MARKER)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "error",
              partitions: int | None = None) -> None:
    """Write ``df`` as a folder of CSV part files.

    The default mode ``error`` refuses to touch an existing folder. Text is
    written unchanged (white space kept), nulls as empty fields and empty
    strings as ``""``. Vector columns cannot be written as CSV; convert them
    first. ``partitions`` optionally coalesces the output into fewer files.
    """
    bad = [f.name for f in df.schema.fields
           if not isinstance(f.dataType, (T.AtomicType, T.NullType))]
    if bad:
        raise ValueError(f"CSV cannot hold the non-scalar columns {bad}")
    if partitions:
        df = df.coalesce(partitions)
    (df.write
       .mode(mode)
       .option("header", header)
       .option("quote", '"')
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("timestampFormat", TIMESTAMP_FORMAT)
       .csv(path))


def _valid_field(raw: Column, data_type: T.DataType) -> Column:
    """True when the text of a field is empty or converts to ``data_type``."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return raw.isNull() | raw.rlike(NUMBER_PATTERN)
    if isinstance(data_type, T.IntegralType):
        return raw.isNull() | (raw.rlike(INTEGER_PATTERN) & raw.try_cast(data_type).isNotNull())
    if isinstance(data_type, T.StringType):
        return F.lit(True)
    return raw.isNull() | raw.try_cast(data_type).isNotNull()


def parse_csv_lines(lines: DataFrame, schema: str | T.StructType, line_col: str = "line",
                    keep: list[str] | tuple[str, ...] = (),
                    header_col: str | None = None, sep: str = ",") -> DataFrame:
    """Parse CSV records held one per row and drop the malformed ones.

    ``lines`` holds one CSV record per row in ``line_col``. Rows where
    ``header_col`` is true are header lines and are skipped, as are empty
    lines. A record is kept only when it has exactly as many fields as the
    schema and every field is empty or valid for its type; a field wrapped in
    double quotes loses them. Empty fields become null; text fields are kept
    unchanged, case and spaces included. Output: the ``keep`` columns followed
    by the schema's columns.

    Everything runs as column expressions inside one stage, so the cost is a
    single pass with no shuffle, whatever the size of the input.
    """
    struct = (lines.sparkSession.createDataFrame([], schema).schema
              if isinstance(schema, str) else schema)
    raw = [f"_field_{i}" for i in range(len(struct.fields))]
    text_schema = ", ".join(f"{name} STRING" for name in raw) + f", {_CORRUPT} STRING"
    parsed = F.from_csv(
        F.col(line_col), text_schema,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "sep": sep,
         "quote": '"', "escape": '"'},
    )
    df = lines.where(F.col(line_col) != "")
    if header_col is not None:
        df = df.where(~F.coalesce(F.col(header_col), F.lit(False)))
    # The filter below cannot pass `inline`, so a line is parsed once, not once for every check.
    df = df.select(*keep, F.inline(F.array(parsed)))
    ok = F.col(_CORRUPT).isNull()
    for name, field in zip(raw, struct.fields):
        ok = ok & _valid_field(F.col(name), field.dataType)
    out = [F.col(name).try_cast(f.dataType).alias(f.name)
           if not isinstance(f.dataType, T.StringType)
           else F.col(name).alias(f.name)
           for name, f in zip(raw, struct.fields)]
    return df.where(ok).select(*keep, *out)


def read_clean_csv(spark: SparkSession, path: str, schema: str | T.StructType,
                   header: bool = True, sep: str = ",") -> DataFrame:
    """Read CSV files against a declared schema, dropping malformed records.

    The files are read as lines and every line is judged whole by
    :func:`parse_csv_lines`, so the rows kept do not depend on which columns
    a later step reads. With ``header`` a line equal to the header (the
    schema's names joined by ``sep``) is skipped wherever it occurs. Assumes
    one record per line (no line breaks inside quoted fields).
    """
    lines = spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")
    header_col = None
    if header:
        struct = (spark.createDataFrame([], schema).schema
                  if isinstance(schema, str) else schema)
        names = sep.join(f.name for f in struct.fields)
        lines = lines.withColumn("_header", F.col("line") == names)
        header_col = "_header"
    return parse_csv_lines(lines, schema, "line", header_col=header_col, sep=sep)

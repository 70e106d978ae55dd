"""Readers for seller-uploaded CSV files.

An upload folder has one subfolder per layout, such as ``layout=1``. All columns are read as strings
with an explicit schema. Lines that do not match their layout are preserved in ``corrupt_record``.

Past uploads are archived line by line in a table ``(file_name, line_no, layout, raw_line)``. It can
be parsed directly, or exported as CSV files to go through the same reader as new uploads.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.frames import empty_df, union_by_name
from tillwise.functions.arrays import bind
from tillwise.sources import folders

# The columns of each file layout, in file order.
LAYOUTS = {
    1: ("order_id", "date_raw", "amount_raw"),
    2: ("order_id", "revision", "date_raw", "amount_raw", "priority_raw"),
    3: ("date_raw", "order_id", "revision", "priority_raw", "amount_raw", "note"),
}
FIELDS = ("order_id", "revision", "date_raw", "amount_raw", "priority_raw", "note")
CORRUPT_RECORD_COLUMN = "corrupt_record"

# A field is either quoted, with inner quotes doubled, or runs to the next comma. An unclosed quote
# runs to the end of the line. Possessive quantifiers prevent backtracking, so matching is linear.
_OPEN_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_CLOSED_FIELD = rf'(?>{_OPEN_FIELD}"[^,]*+|(?!")[^,]*+)'
_CSV_OPTIONS = {"escape": '"'}

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def read_raw_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    line_break: str | None = None,
) -> DataFrame:
    """Read CSV files with headers into ``file_name``, string ``columns`` and ``corrupt_record``.

    If ``line_break`` is not set, any standard line ending is accepted.
    """
    # Use a delimiter that appears in no file, so the reader only skips headers and blank lines.
    reader = spark.read.schema("raw_line string").options(
        sep=f"\x1f{uuid.uuid4().hex}", quote=""
    )
    lines = reader.csv(path, header=True, lineSep=line_break)
    record = _parse_line(columns, wanted=columns)
    return lines.select("_metadata.file_name", F.inline(F.array(record)))


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read an upload folder into one DataFrame, treating lines of unknown layouts as corrupt."""
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"there is no upload folder at {folder}")
    return _read_layouts(spark, folder)


def export_archive(archive: DataFrame, folder: str) -> None:
    """Write archived lines to a new folder as CSV files with headers, in one pass with no shuffle.

    One file per upload would produce many small files and a few very large ones. Instead, each task
    writes one file per layout, and a leading ``upload`` column holds the source file name.
    """
    layout = F.when(F.col("layout").isin(*LAYOUTS), F.col("layout").cast("string"))
    text = F.concat_ws(",", F.url_encode("file_name"), "raw_line")
    data = F.array(F.struct(layout.otherwise("unknown"), F.lit(False), text))
    headers = [
        F.struct(
            F.lit(str(layout_id)), F.lit(True), F.lit(",".join(("upload", *columns)))
        )
        for layout_id, columns in LAYOUTS.items()
    ]
    is_first_in_partition = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    lines = _filter_data_lines(archive).withColumn("opens_files", is_first_in_partition)
    row_array = F.when(
        F.col("opens_files"), F.concat(F.array(*headers), data)
    ).otherwise(data)
    rows = lines.select(F.inline(row_array)).toDF("layout", "is_header", "text")
    ordered = rows.sortWithinPartitions("layout", F.desc("is_header")).drop("is_header")
    ordered.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(
        "layout"
    ).text(folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read :func:`export_archive` output as :func:`read_uploads` would read the original files."""
    rows = _read_layouts(spark, folder, leading=["upload"], line_break="\n")
    upload = F.substring_index(
        F.coalesce("upload", CORRUPT_RECORD_COLUMN, F.lit("")), ",", 1
    )
    original_line = F.substr(CORRUPT_RECORD_COLUMN, F.length(upload) + 2)
    return rows.select(
        F.url_decode(upload).alias("file_name"),
        *FIELDS,
        original_line.alias(CORRUPT_RECORD_COLUMN),
    )


def parse_archive(archive: DataFrame) -> DataFrame:
    """Parse archived lines in one pass into the :func:`read_uploads` columns plus ``layout``."""
    record = _build_corrupt_record(FIELDS)
    for layout, columns in LAYOUTS.items():
        record = F.when(
            F.col("layout") == layout, _parse_line(columns, FIELDS)
        ).otherwise(record)
    # Expand the struct with a generator so that downstream filters do not parse each line again.
    return _filter_data_lines(archive).select(
        "file_name", F.inline(F.array(record)), "layout"
    )


def _parse_line(columns: Sequence[str], wanted: Sequence[str]) -> Column:
    """Parse ``raw_line`` as ``columns`` into a struct of ``wanted`` and ``corrupt_record``.

    The field count is validated first, so the CSV parser never gets a line that could make it fail.
    """
    line = F.col("raw_line")
    null_string = F.lit(None).cast("string")
    prefix_pattern = rf"\A(?:{_CLOSED_FIELD},){{{len(columns) - 1}}}"
    is_complete = line.rlike(rf"{prefix_pattern}{_CLOSED_FIELD}\z")
    has_unclosed_quote = line.rlike(rf"{prefix_pattern}{_OPEN_FIELD}\z")
    parsable_line = F.when(is_complete, line).when(
        has_unclosed_quote, F.concat(line, F.lit('"'))
    )
    schema = ", ".join(f"`{name}` string" for name in columns)

    def build_record(row: Column) -> Column:
        fields = [
            (row[name] if name in columns else null_string).alias(name)
            for name in wanted
        ]
        well_formed = F.struct(*fields, null_string.alias(CORRUPT_RECORD_COLUMN))
        return F.when(row.isNotNull(), well_formed).otherwise(
            _build_corrupt_record(wanted)
        )

    return bind(F.from_csv(parsable_line, schema, _CSV_OPTIONS), build_record)


def _build_corrupt_record(columns: Sequence[str]) -> Column:
    null_fields = [F.lit(None).cast("string").alias(name) for name in columns]
    return F.struct(*null_fields, F.col("raw_line").alias(CORRUPT_RECORD_COLUMN))


def _read_layouts(
    spark: SparkSession,
    folder: str,
    leading: Sequence[str] = (),
    line_break: str | None = None,
) -> DataFrame:
    layouts = {
        f"layout={layout}": (*leading, *columns) for layout, columns in LAYOUTS.items()
    }
    output_columns = "file_name", *leading, *FIELDS, CORRUPT_RECORD_COLUMN
    dfs = [
        empty_df(
            spark,
            StructType([StructField(name, StringType()) for name in output_columns]),
        )
    ]
    for name in folders.list_names(spark, folder):
        if name in layouts:
            dfs.append(
                read_raw_csv(spark, f"{folder}/{name}", layouts[name], line_break)
            )
        elif name.startswith("layout="):
            text = spark.read.text(f"{folder}/{name}", lineSep=line_break)
            lines = text.select(
                "_metadata.file_name", F.col("value").alias(CORRUPT_RECORD_COLUMN)
            )
            dfs.append(lines.filter(F.trim(CORRUPT_RECORD_COLUMN) != ""))
    return union_by_name(dfs)


def _filter_data_lines(archive: DataFrame) -> DataFrame:
    return archive.filter((F.col("line_no") != 1) & (F.trim("raw_line") != ""))

"""Read CSV files with differing headers into string columns with lowercase names.

Spark's CSV source applies one file's header to all the others by position, which misaligns values
when files reorder or omit columns. Empty fields and columns missing from a file are read as null.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import starmap
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    col,
    collect_list,
    concat,
    from_csv,
    get,
    lit,
    lower,
    ltrim,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from civicspark.folders import escape_glob
from civicspark.functions.casts import to_double, to_whole
from civicspark.operators.relational import quoted_col, union_by_name
from civicspark.schemas import DOUBLE, LONG, TEXT, columns

MAX_COLUMNS = 20_000
MAX_LAYOUTS = 1_000

# A field is an optional quoted section (any characters), then text up to a comma or end of line.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_COMPLETE_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_COMPLETE_RECORD_PATTERN = rf"^(?=[\x00-\x20]*+[^\x00-\x20]){_COMPLETE_FIELD_PATTERN}(?:,{_COMPLETE_FIELD_PATTERN})*+\z"
_OPTIONS = {"escape": '"', "multiLine": "true"}
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# From narrowest to widest: each type can hold the values of those before it.
_TYPES = (LONG, DOUBLE, TEXT)


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.csv`` files, of any size. Files with the same layout share a scan.

    A file with one complete record per line can be split across tasks. A file with line breaks
    inside quoted fields is not splittable and must be read by a single task.
    """
    lines_df = spark.read.text(folder, pathGlobFilter="*.[cC][sS][vV]")
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    files_df = (
        lines_df.filter(col("value") != "")
        .select("_metadata.file_path", "value", position.alias("line"))
        .groupBy("file_path")
        .agg(
            _parse_header(min_by("value", "line")).alias("header"),
            bool_and(col("value").rlike(_COMPLETE_RECORD_PATTERN)).alias("by_line"),
        )
    )
    # Collect each layout and path once, comparable in size to the file listing Spark already holds.
    paths = sort_array(collect_list("file_path")).alias("paths")
    layouts = (
        files_df.groupBy("header", "by_line")
        .agg(paths)
        .orderBy("paths")
        .take(MAX_LAYOUTS + 1)
    )
    if len(layouts) > MAX_LAYOUTS:
        raise ValueError(
            f"over {MAX_LAYOUTS} different first lines: some files must lack a header"
        )

    def read_files(
        header: list[str], is_splittable: bool, uris: list[str]
    ) -> DataFrame:
        reader = spark.read.schema(_positional_schema(len(header))).options(
            header=True, **_OPTIONS
        )
        fields_df = reader.csv(
            [escape_glob(unquote(uri)) for uri in uris], multiLine=not is_splittable
        )
        names = dict.fromkeys(filter(None, header))
        return fields_df.select(
            *[fields_df[header.index(name)].alias(name) for name in names]
        )

    return union_by_name([lines_df.select().limit(0), *starmap(read_files, layouts)])


def parse_csv_bodies(
    files_df: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Parse the CSV file in each row's ``body``, optionally limited to the columns in ``only``.

    Each body is split into records, which are parsed by position and mapped to its header names.
    """
    with_header_df = files_df.withColumn("header", _parse_header(col("body")))
    last_positions = _last_positions(with_header_df)
    names = [name for name in last_positions if only is None or name in only]
    schema_ddl = _positional_schema(1 + max(last_positions.values(), default=0)).toDDL()
    positions = array(
        *[array_position("header", name).cast("int") - 1 for name in names]
    )
    records = regexp_extract_all(_strip_bom(col("body")), lit(_RECORD_PATTERN), 0)
    fields_df = (
        with_header_df.withColumn("positions", positions)
        .select("positions", posexplode(records).alias("line", "record"))
        .filter(col("line") > 0)
        .select("positions", from_csv("record", schema_ddl, _OPTIONS).alias("record"))
        .select("positions", array("record.*").alias("fields"))
    )
    return fields_df.select(
        *[
            get("fields", col("positions")[index]).alias(name)
            for index, name in enumerate(names)
        ]
    )


def infer_schema(df: DataFrame, keep_text: Collection[str] = ()) -> StructType:
    """Infer the narrowest type (bigint, double or string) that fits each string column's values.

    All rows are scanned rather than sampled, so an outlier can't break the cast. Use ``keep_text``
    for columns that look numeric but must remain strings, such as postal codes.
    """
    type_indices = df.agg(
        *[F.max(_type_index(quoted_col(name))) for name in df.columns]
    ).first()
    return StructType(
        [
            StructField(
                name, TEXT if index is None or name in keep_text else _TYPES[index]
            )
            for name, index in zip(df.columns, type_indices)
        ]
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, using null for missing columns and invalid values.

    Values are cast to string first, so a typed table gives the same result as its source files.
    """

    def cast_field(field: StructField) -> Column:
        text = (quoted_col(field.name) if field.name in df.columns else lit(None)).cast(
            TEXT
        )
        converters = {LONG: to_whole, DOUBLE: to_double}
        return (
            converters[field.dataType](text) if field.dataType in converters else text
        )

    return df.select(*[cast_field(field).alias(field.name) for field in schema])


def _type_index(text: Column) -> Column:
    return (
        when(to_whole(text).isNotNull(), _TYPES.index(LONG))
        .when(to_double(text).isNotNull(), _TYPES.index(DOUBLE))
        .when(text.isNotNull(), _TYPES.index(TEXT))
    )


def _last_positions(df: DataFrame) -> dict[str, int]:
    """Map each column name to its highest position in any header, ordered by lowest position."""
    column_positions = (
        df.select(posexplode("header").alias("position", "name"))
        .filter(col("name") != "")
        .groupBy("name")
        .agg(F.min("position").alias("earliest"), F.max("position").alias("last"))
        .orderBy("earliest", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(column_positions) > MAX_COLUMNS:
        raise ValueError(
            f"over {MAX_COLUMNS} column names: some files must lack a header line"
        )
    return {column.name: column.last for column in column_positions}


def _positional_schema(num_fields: int) -> StructType:
    return columns(**{f"field_{index}": TEXT for index in range(num_fields)})


def _strip_bom(text: Column) -> Column:
    return ltrim(text, lit(_BYTE_ORDER_MARK))


def _parse_header(text: Column) -> Column:
    # Use a regex because from_csv needs the number of fields, which isn't known yet.
    line = concat(lit(","), lower(regexp_extract(_strip_bom(text), _RECORD_PATTERN, 0)))
    fields = regexp_extract_all(line, lit(f",({_FIELD_PATTERN})"), 1)
    return transform(fields, lambda field: regexp_replace(field, r'^"|"\z|"(")', "$1"))

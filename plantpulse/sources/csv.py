"""Headed CSV landing files in, headed CSV reports out.

Reading keeps text exactly as sent: nothing is trimmed, nothing is parsed as
a date, and line breaks inside quoted values survive. Large files are split over
many tasks all the same. Each task counts the quotes of its lines; from
the counts of the parts before it follows whether a part starts inside a
quoted value, and so where its records begin. The lines are stored in the
shared folder meanwhile, because another read could split the files elsewhere.

Values go to the columns that their file's header names. They are text at first
(no type inference), then the missing-value tokens below become null, and
finally each column is cast to its declared type; a value that does not
convert becomes null instead of failing the job.

Writing a report puts a small table into one sorted, headed file; text is
written untrimmed and dates as ``yyyy-MM-dd``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.session import stored

# Exact field values read as missing, as the common CSV tools of the
# feeds' producers treat them: the empty string and these 18 tokens. A token
# padded with a space is ordinary text.
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

_PARSE_OPTIONS = {
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _marked_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """All lines of the files, stored with what their quotes say about record borders.

    A line has its ``file``, the ``block`` (first byte) of the part that one
    task reads, and its number ``line`` there. ``odd`` lines open or close a
    quoted value. ``inside`` tells whether the line starts within one, and
    ``opener`` which line opened it, both as seen from the block alone.
    """
    raw = spark.read.option("lineSep", "\n").text(path if isinstance(path, str) else list(path))
    lines = raw.select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    marks = {"line": T.LongType(), "odd": T.BooleanType(), "inside": T.BooleanType(), "opener": T.LongType()}
    schema = T.StructType([*lines.schema, *[T.StructField(name, kind) for name, kind in marks.items()]])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, line, quotes, opener = None, 0, 0, -1
        for batch in batches:
            odd = pc.count_substring(batch.column(0), '"').to_numpy() & 1
            files, blocks = pc.dictionary_encode(batch.column(1)), batch.column(2).to_numpy()
            new = np.diff(files.indices.to_numpy()) | np.diff(blocks)
            edges = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
            columns: list[list[np.ndarray]] = [[], [], []]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                place = (files[start].as_py(), blocks[start])
                if place != current:
                    current, line, quotes, opener = place, 0, 0, -1
                part, numbers = odd[start:end], np.arange(line, line + end - start)
                before = quotes + np.cumsum(part) - part
                openers = np.maximum.accumulate([opener, *np.where(part, numbers, -1)])
                for column, values in zip(columns, (numbers, before & 1, openers[:-1])):
                    column.append(values)
                line, quotes, opener = line + end - start, int(before[-1] + part[-1]), int(openers[-1])
            numbers, inside, openers = (np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns)
            opened = pa.array(openers, pa.int64(), mask=openers < 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers), pa.array(odd == 1), pa.array(inside == 1), opened], names=schema.names)

    return stored(lines.mapInArrow(mark, schema), "csv_lines")


def read_records(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """``file, place, is_header, text`` of every CSV record, however the files are split into tasks.

    ``place`` numbers the lines of all files, by file name and then from top to
    bottom. Values may hold line breaks if they are quoted; quotes inside
    a value must be doubled. Only records of several lines are shuffled.
    """
    lines = _marked_lines(spark, path)
    # What the blocks before it say about a block; there is one row for each block.
    odd = F.when(F.col("odd"), F.col("line"))
    blocks = lines.groupBy("file", "block").agg(F.count("*").alias("lines"), F.count(odd).alias("quotes"), F.max(odd).alias("last"))
    # A "+" in an address stands for itself, everything else is decoded.
    name = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    in_all = Window.orderBy(name, "block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.col("last").isNotNull(), F.struct("block", F.col("last").alias("line")))
    blocks = blocks.select(
        "file",
        "block",
        (F.coalesce(F.sum("quotes").over(in_file), F.lit(0)) % 2 == 1).alias("starts_inside"),
        F.last(last, ignorenulls=True).over(in_file).alias("opened_before"),
        F.coalesce(F.sum("lines").over(in_all), F.lit(0)).alias("lines_before"),
    )
    placed = lines.join(F.broadcast(blocks), ["file", "block"]).withColumns(
        {"continued": F.col("inside") != F.col("starts_inside"), "place": F.col("lines_before") + F.col("line")}
    )
    is_header = (F.col("block") == 0) & (F.col("line") == 0)
    whole = placed.where(~F.col("continued") & ~F.col("odd")).select("file", "place", is_header.alias("is_header"), "text")
    opened = F.coalesce(F.when(F.col("opener").isNotNull(), F.struct("block", F.col("opener").alias("line"))), F.col("opened_before"))
    own = F.struct("block", "line")
    parts = placed.where(F.col("continued") | F.col("odd")).withColumn("record", F.when(F.col("continued"), opened).otherwise(own))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda p: p["text"])
    joined = parts.groupBy("file", "record").agg(F.min("place").alias("place"), F.max(is_header).alias("is_header"), F.array_join(texts, "\n").alias("text"))
    return whole.unionByName(joined.drop("record"))


def _columns_by_file(records: DataFrame, names: Sequence[str]) -> tuple[DataFrame, int]:
    """``file, at, missing, returns`` for every file, and the number of columns of the widest one.

    ``at`` holds the position of each of ``names`` in the file's own header (0
    if missing), and ``returns`` whether its lines end in a carriage return too.
    """
    heads = records.where("is_header").select("file", F.regexp_replace("text", "^\ufeff|\r$", "").alias("header"), F.endswith("text", F.lit("\r")).alias("returns"))
    width = heads.agg(F.max(F.regexp_count("header", F.lit(",")))).first()[0]
    width = 1 if width is None else width + 1
    wanted = F.array(*[F.lit(n) for n in names])
    files = heads.withColumn("header", _fields("header", width)).select(
        "file",
        F.transform(wanted, lambda n: F.array_position("header", n)).alias("at"),
        F.filter(wanted, lambda n: ~F.coalesce(F.array_contains("header", n), F.lit(False))).alias("missing"),
        "returns",
    )
    return files, width


def _fields(text: str, width: int) -> Column:
    """The first ``width`` values of a record, as an array."""
    values = F.from_csv(F.col(text), ", ".join(f"_{i} string" for i in range(width)), _PARSE_OPTIONS)
    return F.transform(F.array(values), lambda v: F.array(*[v[f"_{i}"] for i in range(width)]))[0]


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType,
    na_tokens: Sequence[str] = tuple(NA_TOKENS),
    arrival: Sequence[str] = (),
) -> DataFrame:
    """Read headed CSV files with a declared schema, mapping missing-value tokens to null.

    Every file's own header tells where its values belong, so files may differ in
    the order of their columns and have others besides. A file without one of
    the declared columns is an error. Only the columns ``arrival`` may be
    missing, from all files alike: the first is then filled with the rows'
    places by file name and line, the others with null.
    """
    names = schema.fieldNames()
    records = read_records(spark, path)
    files, width = _columns_by_file(records, names)
    files = stored(files, "csv_headers")
    required = F.array_except("missing", F.array(*[F.lit(n) for n in arrival]).cast("array<string>"))
    lacking = files.where(F.size(required) > 0).select("file", required.alias("missing")).first()
    if lacking:
        raise ValueError(f"{lacking['file']} has no column {', '.join(lacking['missing'])}")
    numbered = False
    if arrival:
        without = files.agg(F.count_if(F.array_contains("missing", arrival[0])), F.count("*")).first()
        numbered = without[0] > 0
        if numbered and without[0] < without[1]:
            raise ValueError(f"some of the files have a column {arrival[0]}, and others have none")

    text = F.when(F.col("returns"), F.regexp_replace("text", "\r$", "")).otherwise(F.col("text"))
    rows = records.where(~F.col("is_header")).join(F.broadcast(files.select("file", "at", "returns")), "file").withColumn("text", text)
    values = rows.where(F.length("text") > 0).select("place", "at", _fields("text", width).alias("values"))
    columns = []
    for i, field in enumerate(schema.fields):
        value = F.get("values", (F.col("at")[i] - 1).cast("int"))
        value = F.when(~value.isin(list(na_tokens)), value)
        if not isinstance(field.dataType, T.StringType):
            value = value.try_cast(field.dataType)
        if numbered and field.name == arrival[0]:
            value = F.col("place").cast(field.dataType)
        columns.append(value.alias(field.name))
    return values.select(*columns)


def read_feed_csv(spark: SparkSession, path: str, schema: T.StructType, arrival: Sequence[str] = ("feed_offset", "ingested_at")) -> DataFrame:
    """Read feed files that may lack the ``arrival`` columns, as plain exports do.

    Rows then count as arrived in the order in which they stand: by file name,
    then by line, however many tasks read a file.
    """
    return read_csv(spark, path, schema, arrival=arrival)


def write_csv(df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> None:
    """Write a table as headed CSV part files (one per partition), overwriting ``path``."""
    writer = df.write.mode("overwrite")
    for k, v in _WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.option("timestampNTZFormat", timestamp_format).csv(path)


def write_report_csv(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str | Column],
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
) -> None:
    """Write a small report as one headed, sorted CSV file, overwriting ``path``.

    Only for tables bounded by design (one row per day or per check); feed-size
    tables go through ``write_csv``. An empty table still gets its header.
    """
    write_csv(df.repartition(1).sortWithinPartitions(*sort_by), path, timestamp_format)

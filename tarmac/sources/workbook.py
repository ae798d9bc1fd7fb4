"""Spreadsheet booking exports: raw rows of cells to typed booking records.

Exports are spreadsheet XML workbooks (``Workbook/Worksheet/Table/Row/Cell/
Data``).  Each row is read as the ordered list of its cell texts; a cell
without data keeps its position as null.  Row 0 of every sheet is the
header, which later sheets repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import ensure_checkpoint_dir

# Header names of the ten booking fields, in export order.
HEADER = ["firstname", "lastname", "address", "age", "source", "dest",
          "travelDate", "class", "bookingTime", "npass"]

ROWS_SCHEMA = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

_ROW_SCHEMA = T.StructType([T.StructField("Cell", T.ArrayType(T.StructType([T.StructField("Data", T.StructType([
    T.StructField("_VALUE", T.StringType()), T.StructField("_Type", T.StringType())]))])))])

# The start of a sheet, a row without cells, and a row with all that is in it.  No cell text can
# look like one, as it has no "<" of its own.
_PARTS = r"(?s)<(?:\w+:)?Worksheet\b|<(?:\w+:)?Row\b[^>]*/>|<(?:\w+:)?Row\b[^>]*>.*?</(?:\w+:)?Row>"


def read_spreadsheet_xml(spark: SparkSession, path: str, row_end: str = "</Row>") -> DataFrame:
    """Read every row of every sheet of the workbooks under ``path``.

    Returns (workbook, sheet, row_no, cells) with all text kept as is; sheets are
    numbered from 1 and rows from 0, in file order.

    Files are cut at ``row_end``, so several tasks read one large sheet.  Rows that end
    otherwise are found too, but only together with those before the next ``row_end``: for
    exports that write ``</ss:Row>`` throughout, pass that.  Rows are numbered within each
    piece of a file, and the counts of the pieces before it are added.
    """
    ensure_checkpoint_dir(spark)
    pieces = (spark.read.option("lineSep", row_end).text(path)
              .select(F.input_file_name().alias("workbook"), F.col("_metadata.file_block_start").alias("piece"),
                      F.monotonically_increasing_id().alias("line"), F.concat("value", F.lit(row_end)).alias("text"))
              .select("workbook", "piece", "line", F.posexplode(F.regexp_extract_all("text", F.lit(_PARTS), F.lit(0))).alias("part", "text")))
    parsed = F.from_xml("text", _ROW_SCHEMA.simpleString(), {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"})
    is_sheet = F.col("text").rlike(r"Worksheet$")
    cells = F.when(~is_sheet, F.coalesce(F.transform(parsed["Cell"], lambda c: c["Data"]["_VALUE"]), F.array().cast("array<string>")))
    so_far = Window.partitionBy("workbook", "piece").orderBy("line", "part")
    rows = (pieces.select("workbook", "piece", "line", "part", cells.alias("cells"))
            .withColumns({"sheet": F.count_if(F.col("cells").isNull()).over(so_far), "at": F.count("cells").over(so_far)})
            .drop("line", "part").checkpoint())

    before = Window.partitionBy("workbook").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy("workbook", "piece").agg(F.max("sheet").alias("s"), F.max("at").alias("r"))
              .select("workbook", "piece", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("s", "r")]))
    placed = (rows.where("cells IS NOT NULL").join(counts, ["workbook", "piece"])
              .select("workbook", (F.col("sheet") + F.col("s")).alias("sheet"), (F.col("at") + F.col("r")).alias("at"), "cells"))
    first = placed.groupBy("workbook", "sheet").agg(F.min("at").alias("first"))
    return (placed.join(first, ["workbook", "sheet"])
            .select("workbook", F.col("sheet").cast("int"), (F.col("at") - F.col("first")).cast("int").alias("row_no"), "cells"))


def _integer(text: Column) -> Column:
    """Integer value of the text, also of a whole-number decimal such as '34.0'."""
    d = text.try_cast("double")
    whole = text.rlike(r"^\s*[+-]?\d+(\.0*)?\s*$") & (d >= -2147483648) & (d <= 2147483647)
    return F.when(whole, d.cast("long").cast("int"))


def _date(text: Column) -> Column:
    """Date of 'YYYY-MM-DD' or 'YYYY-MM-DDT00:00:00.000', else null."""
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2}(T00:00:00\.000)?$")
    return F.when(ok, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


_TIME = r"^(?:\d{4}-\d{2}-\d{2}T)?(\d{2}):(\d{2}):(\d{2})(?:\.\d+)?$"


def _seconds(text: Column) -> Column:
    """Seconds since midnight of 'HH:MM:SS' or of the time part of a date-time text."""
    m, h, mi, s = (F.regexp_extract(text, _TIME, i) for i in range(4))
    valid = (m != "") & (h.cast("int") < 24) & (mi.cast("int") < 60) & (s.cast("int") < 60)
    return F.when(valid, h.cast("int") * 3600 + mi.cast("int") * 60 + s.cast("int"))


def _filled_rows(rows: DataFrame, width: int) -> DataFrame:
    """Rows that hold a record, with their first ``width`` cells as ``_c``."""
    cut = F.slice("cells", 1, width)
    cells = F.transform(cut, lambda c: F.when(c != "", c))
    return (rows.where(F.size("cells") >= width)
            .withColumn("_c", cells)
            .where(~F.col("_c").eqNullSafe(F.array(*[F.lit(h) for h in HEADER])))
            .where(F.exists("_c", lambda c: c.isNotNull())))


def text_records(rows: DataFrame) -> DataFrame:
    """Records of raw rows as ten text columns named by the header, text as it is.

    Drops the same rows as :func:`records_from_rows`.
    """
    return _filled_rows(rows, len(HEADER)).select(*[F.get(F.col("_c"), i).alias(h) for i, h in enumerate(HEADER)])


def records_from_rows(rows: DataFrame, width: int = len(HEADER)) -> DataFrame:
    """Typed booking records from raw rows.

    Rows with fewer than ``width`` cells are dropped and longer ones cut to
    ``width``; repeated header rows and rows whose cells are all null or
    empty are dropped.  Empty cells become null; other text is kept as is.
    """
    kept = _filled_rows(rows, width)
    c = [F.get(F.col("_c"), i) for i in range(width)]
    return kept.select(
        "workbook", "sheet", "row_no",
        c[0].alias("firstname"), c[1].alias("lastname"), c[2].alias("address"),
        _integer(c[3]).alias("age"), c[4].alias("source"), c[5].alias("dest"),
        _date(c[6]).alias("travel_date"), c[7].alias("requested_class"),
        _seconds(c[8]).alias("booking_sec"), _integer(c[9]).alias("npass"))

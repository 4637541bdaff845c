"""Thread-shop ledgers: whole text files -> typed sale records -> colour and daily reports.

In a ledger, ';,;' separates fields and every other ',' separates records,
so the record separator also occurs inside the field separator and a line
based reader cannot split them. Each file's text is handled inside one task
(files are at most tens of kilobytes); Spark parallelises across files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import WHITESPACE, strip_whitespace
from tessera.operators.ids import assign_row_ids
from tessera.session import folder_key, job_folder, stage_table
from tessera.sources.tables import read_table

FIELD_SEP = ";,;"
# Stand-in for the field separator while records are split; cannot occur in text.
_FIELD_MARK = "\u0001"
# The thread colours the shop sells, in report order.
COLOURS = ["white", "black", "red", "blue", "green", "yellow", "purple"]

SALE_COLUMNS = ["file_name", "record_no", "customer", "price", "colours", "sale_date"]


def _record_texts(content: Column) -> Column:
    """The non-empty records of a text, with marks between their fields."""
    text = F.replace(content, F.lit(FIELD_SEP), F.lit(_FIELD_MARK))
    return F.filter(F.split(text, ","), lambda r: F.btrim(r, F.lit(WHITESPACE)) != F.lit(""))


def _fields(record_text: Column) -> Column:
    return F.transform(F.split(record_text, _FIELD_MARK), lambda f: F.btrim(f, F.lit(WHITESPACE)))


def _as_written(record_text: Column) -> Column:
    return F.replace(record_text, F.lit(_FIELD_MARK), F.lit(FIELD_SEP))


def split_records(files: DataFrame) -> DataFrame:
    """(file_name, record_no, record_text, fields): one row per non-empty record."""
    rows = files.select("file_name", F.posexplode(_record_texts(F.col("content"))).alias("record_no", "record_text"))
    return rows.select("file_name", F.col("record_no").cast("int").alias("record_no"),
                       _as_written(F.col("record_text")).alias("record_text"), _fields(F.col("record_text")).alias("fields"))


def type_sales(records: DataFrame) -> DataFrame:
    """Typed sales from records that have exactly four fields."""
    f = F.col("fields")
    price = F.regexp_replace(F.get(f, 1), r"[$\s]", "").try_cast("decimal(18,2)")
    colours = F.transform(F.split(F.get(f, 2), "&"), lambda c: strip_whitespace(c))
    sale_date = F.try_to_date(F.get(f, 3), "MM/dd/yy")
    return records.select("file_name", "record_no", F.get(f, 0).alias("customer"),
                          price.alias("price"), colours.alias("colours"),
                          sale_date.alias("sale_date"))


def parse_ledger(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sales, rejects). Rejects are records without exactly four fields, kept with
    their file name, position and raw text."""
    records = split_records(files)
    good = records.filter(F.size("fields") == 4)
    rejects = (records.filter(F.size("fields") != 4)
               .select("file_name", "record_no", "record_text",
                       F.size("fields").alias("field_count")))
    return type_sales(good), rejects


def split_archive(spark: SparkSession, path: str) -> DataFrame:
    """(record_no, record_text, fields) from one ledger file of any size, in text order.

    Spark cuts the file into blocks, and tasks read it in pieces from comma to comma. A comma
    with semicolons on both sides may stand inside a field separator, so it only ends a record after
    a closer look; any other comma surely does. Pieces are joined again between sure ends, also
    across blocks, and split like a small ledger. Each task holds the pieces of one block at most.
    """
    pieces = (spark.read.option("lineSep", ",").text(path)
              .select("value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place")))
    in_block = Window.partitionBy("block").orderBy("place")
    pieces = stage_table(pieces.withColumn("before", F.lag("value").over(in_block)), "ledger_pieces")

    # One row per block: how the block before it ends.
    blocks = pieces.groupBy("block").agg(F.max_by("value", "place").alias("_last"))
    blocks = blocks.select("block", F.lag("_last").over(Window.orderBy("block")).alias("_before"))
    before = F.coalesce("before", "_before")
    sure = ~(F.coalesce(before.endswith(";"), F.lit(False)) & F.col("value").startswith(";"))
    marked = pieces.join(F.broadcast(blocks), "block").select("block", "place", "value", sure.cast("long").alias("_starts"))
    starts = marked.groupBy("block").agg(F.sum("_starts").alias("_n"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select("block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))

    stretch = F.col("_offset") + F.sum("_starts").over(in_block)
    texts = (marked.join(F.broadcast(offsets), "block").select(stretch.alias("stretch"), F.struct("block", "place", "value").alias("piece"))
             .groupBy("stretch").agg(F.array_sort(F.collect_list("piece")).alias("pieces")))
    content = F.array_join(F.transform("pieces", lambda p: p["value"]), ",")
    records = texts.select("stretch", F.posexplode(_record_texts(content)).alias("at", "record_text"))
    numbered = assign_row_ids(records, ["stretch", "at"], "record_no")
    return numbered.select("record_no", _as_written(F.col("record_text")).alias("record_text"), _fields(F.col("record_text")).alias("fields"))


def import_ledger_archive(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Typed sales of one ledger file of any size. Sales and the records without exactly four
    fields are stored below ``target``, replacing earlier output."""
    target = target.rstrip("/")
    records = split_archive(spark, path).withColumn("file_name", F.lit(path))
    (records.filter(F.size("fields") != 4).select("record_no", "record_text", F.size("fields").alias("field_count"))
     .write.mode("overwrite").parquet(f"{target}/rejects"))
    type_sales(records.filter(F.size("fields") == 4)).drop("file_name").write.mode("overwrite").parquet(f"{target}/sales")
    return spark.read.parquet(f"{target}/sales")


def ledger_report(sales: DataFrame, colours: list[str] = COLOURS) -> DataFrame:
    """Units and revenue per listed colour; a sale adds its price once to each of its colours."""
    spark = sales.sparkSession
    entries = sales.select("file_name", "record_no", "price", F.explode("colours").alias("colour"))
    per_sale = (entries.groupBy("file_name", "record_no", "colour")
                .agg(F.count(F.lit(1)).alias("_units"), F.first("price").alias("_price")))
    per_colour = per_sale.groupBy("colour").agg(F.sum("_units").alias("units"),
                                                F.sum("_price").alias("revenue"))
    listed = spark.createDataFrame([(c, i) for i, c in enumerate(colours)],
                                   "colour string, _order int")
    out = F.broadcast(listed).join(per_colour, "colour", "left")
    return out.select("colour", F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                      F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
                      "_order").orderBy("_order").drop("_order")


def ledger_daily_revenue(sales: DataFrame) -> DataFrame:
    """Per sale date: sales, revenue and distinct customers."""
    return sales.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("price").cast("decimal(18,2)").alias("revenue"),
        F.count_distinct("customer").alias("customers"))


def ledger_customer_history(sales: DataFrame) -> DataFrame:
    """Per customer text: sales, revenue, the distinct colours bought (sorted) and the
    first and last sale dates."""
    colours = (sales.select("customer", F.explode("colours").alias("colour")).distinct()
               .groupBy("customer").agg(F.array_sort(F.collect_list("colour")).alias("colours")))
    totals = sales.groupBy("customer").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").cast("decimal(18,2)").alias("revenue"),
        F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"))
    return (totals.join(colours, "customer", "left")
            .select("customer", "sales", "revenue",
                    F.coalesce("colours", F.array().cast("array<string>")).alias("colours"),
                    "first_sale", "last_sale"))


def read_ledger_files(spark: SparkSession, path: str) -> DataFrame:
    """Ledger text files from a folder, one row per file (file_name, content)."""
    df = spark.read.text(path, wholetext=True)
    return df.select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
                     F.col("value").alias("content"))


def _files(spark, tables_dir):
    return read_table(spark, tables_dir, "ledger_files")


def parse_ledger_job(spark, tables_dir):
    """Typed sale records from the ledger files. Records without exactly four fields are set
    aside in the job's folder, where a repeated run replaces them."""
    sales, rejects = parse_ledger(_files(spark, tables_dir))
    rejects.write.mode("overwrite").parquet(rejects_folder(spark, tables_dir))
    return sales


def rejects_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where ``parse_ledger_job`` keeps the rejected records of a tables folder."""
    return job_folder(spark, "ledger_rejects", folder_key(tables_dir))


def ledger_rejects_job(spark, tables_dir):
    """Ledger records without exactly four fields, with file, position and raw text."""
    return parse_ledger(_files(spark, tables_dir))[1]


def ledger_report_job(spark, tables_dir):
    return ledger_report(parse_ledger(_files(spark, tables_dir))[0])


def ledger_daily_revenue_job(spark, tables_dir):
    return ledger_daily_revenue(parse_ledger(_files(spark, tables_dir))[0])


def ledger_customer_history_job(spark, tables_dir):
    return ledger_customer_history(parse_ledger(_files(spark, tables_dir))[0])

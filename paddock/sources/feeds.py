"""Scans of the feed tables.

A feed table holds every delivery of one entity; ``file_date`` names the
delivery a row came in. Feeds are read with their declared schema, so the
scan prunes to the columns a job uses and pushes ``file_date`` filters down
to Parquet.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from paddock.sources.schemas import feed_schema
from paddock.sources.storage import folders


def feed_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, base: str, table: str) -> DataFrame:
    """All deliveries of a feed, typed by its declared schema plus ``file_date``."""
    return spark.read.schema(feed_schema(table, with_file_date=True)).parquet(feed_path(base, table))


def read_feeds(spark: SparkSession, base: str, tables) -> dict[str, DataFrame]:
    return {t: read_feed(spark, base, t) for t in tables}


def delivery_rows(feed: DataFrame, file_date: str) -> DataFrame:
    """The rows of one delivery (a pushed-down equality on ``file_date``)."""
    return feed.where(F.col("file_date") == F.lit(file_date))


def latest_delivery(*feeds: DataFrame) -> str | None:
    """The newest delivery date present in any of the feeds, None when they are empty."""
    return max((d for (d,) in (f.agg(F.max("file_date")).first() for f in feeds) if d is not None), default=None)


def delivery_dates(feed: DataFrame, up_to: str | None = None) -> list[str]:
    """Delivery dates present in a feed, oldest first.

    The result has one value per delivery, a handful per year, so it is
    collected to order the loads.
    """
    dates = feed.select("file_date").where(F.col("file_date").isNotNull())
    if up_to is not None:
        dates = dates.where(F.col("file_date") <= F.lit(up_to))
    return sorted(r[0] for r in dates.distinct().collect())


def all_delivery_dates(feeds: dict[str, DataFrame], up_to: str | None = None) -> list[str]:
    """Delivery dates present in any of the feeds, oldest first (one scan)."""
    union = None
    for df in feeds.values():
        part = df.select("file_date")
        union = part if union is None else union.unionByName(part)
    if up_to is not None:
        union = union.where(F.col("file_date") <= F.lit(up_to))
    return sorted(r[0] for r in union.where(F.col("file_date").isNotNull()).distinct().collect())


# Dated CSV deliveries: <root>/<file_date>/<table>.csv, bound by position to the declared schema.

# Feeds whose files start with a header line; the others are read with every line as data, so a
# header line there arrives as a row with NULL ids and is quarantined by the loads.
CSV_WITH_HEADER = {"circuits": True, "races": True, "constructors": True, "drivers": True, "results": True,
                   "pit_stops": False, "lap_times": False, "qualifying": False}
# The last yyyy-MM-dd folder of a file's path names its delivery.
DATE_FOLDER = r".*/(\d{4}-\d{2}-\d{2})/"
# The whole line of a row with a field that doesn't fit its type; such fields are read as NULL.
BAD_LINE = "bad_line"
# Quoting as RFC 4180 (a quote inside a quoted field is doubled); text such as \N stays as it is.
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BAD_LINE}
# The largest feeds hold numbers and times only. Text of the others may contain line breaks, so one task reads a file whole.
ONE_LINE_ROWS = ("lap_times", "pit_stops", "qualifying")


def csv_dates(spark: SparkSession, root: str) -> list[str]:
    """The dates that folders directly below ``root`` are named for, oldest first."""
    return [name for name in folders(spark, root) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", name)]


def csv_delivery_path(root: str, file_date: str, table: str) -> str:
    return f"{root.rstrip('/')}/{file_date}/{table}.csv"


def csv_reader(spark: SparkSession, table: str, header: bool | None = None) -> DataFrameReader:
    """Reads CSV files of a feed by position, with ``bad_line`` as a last column."""
    schema = feed_schema(table).add(BAD_LINE, "string")
    options = CSV_OPTIONS | {"multiLine": table not in ONE_LINE_ROWS, "header": CSV_WITH_HEADER[table] if header is None else header}
    return spark.read.schema(schema).options(**options)


def read_csv_delivery(spark: SparkSession, root: str, file_date: str, table: str,
                      header: bool | None = None) -> DataFrame:
    """One dated CSV delivery of a feed, typed by its declared schema, with ``bad_line`` and ``file_date`` added."""
    return csv_reader(spark, table, header).csv(csv_delivery_path(root, file_date, table)).withColumn("file_date", F.lit(file_date))


def read_csv_feed(spark: SparkSession, root: str, table: str, header: bool | None = None) -> DataFrame:
    """Every dated CSV delivery of a feed below ``root`` as one feed table, ``bad_line`` included.

    ``file_date`` comes from each file's date folder (the file metadata
    column), so a new delivery folder is picked up without listing folders
    on the driver.
    """
    df = csv_reader(spark, table, header).csv(f"{root.rstrip('/')}/*/{table}.csv")
    return df.withColumn("file_date", F.regexp_extract(F.col("_metadata.file_path"), DATE_FOLDER, 1))

"""The raw layer: feed files in their text layouts, and catalog tables over them.

``write_raw_layouts`` writes one delivery of each feed, without
``file_date``, in the layout its producer uses:

==============  =====================================================
circuits        CSV with a header line
races           CSV with a header line
constructors    JSON lines
results         JSON lines
drivers         JSON lines, forename and surname inside a struct ``name``
pit_stops       multi-line JSON documents (a JSON array per file)
lap_times       a folder of headerless CSV files
qualifying      a folder of multi-line JSON documents
==============  =====================================================

A multi-line JSON document cannot be split between readers, so documents
are written per group of rows, sized to ``rows_per_document``, and a folder
of them is read back in parallel.

``define_raw_tables`` then declares one external table per feed in a raw
namespace, with the declared schemas; dropping and redefining a table
leaves its files in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.expressions import full_name
from paddock.sources.feeds import delivery_rows
from paddock.sources.schemas import FEED_DDL, TABLES, ddl_columns, struct_of

LAYOUTS = {
    "circuits": ("csv", {"header": "true"}),
    "races": ("csv", {"header": "true"}),
    "constructors": ("json", {}),
    "results": ("json", {}),
    "drivers": ("json", {}),
    "pit_stops": ("json", {"multiLine": "true"}),
    "lap_times": ("csv", {}),
    "qualifying": ("json", {"multiLine": "true"}),
}

# Text options that keep values exactly through CSV: the literal \N, quotes, and leading or
# trailing spaces (Spark's CSV writer trims them unless told not to).
CSV_TEXT = {
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

DRIVERS_NESTED_DDL = (
    "driver_id BIGINT, driver_ref STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob STRING, nationality STRING, url STRING"
)


def raw_schema(table: str) -> T.StructType:
    if table == "drivers":
        return struct_of(DRIVERS_NESTED_DDL)
    return struct_of(FEED_DDL[table])


def raw_path(root: str, table: str) -> str:
    ext = {"csv": "csv", "json": "json"}[LAYOUTS[table][0]]
    if table in ("lap_times", "qualifying"):
        return f"{root}/{table}"
    return f"{root}/{table}.{ext}"


def _nested_drivers(df: DataFrame) -> DataFrame:
    return df.select(
        "driver_id", "driver_ref", "number", "code",
        F.struct("forename", "surname").alias("name"), "dob", "nationality", "url",
    )


def _multiline_documents(df: DataFrame, rows_per_document: int) -> DataFrame:
    """One JSON array text per group of rows (by a hash of all columns), about ``rows_per_document`` each."""
    n = max(1, df.count() // max(1, rows_per_document) + 1)
    group = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n))
    docs = df.withColumn("_doc", group).groupBy("_doc").agg(
        F.collect_list(F.to_json(F.struct(*[F.col(c) for c in df.columns if c != "_doc"]), {"ignoreNullFields": "false"})).alias("_rows")
    )
    return docs.select("_doc", F.concat(F.lit("[\n"), F.array_join("_rows", ",\n"), F.lit("\n]")).alias("value"))


def write_raw_layouts(
    feeds: dict[str, DataFrame], root: str, file_date: str, rows_per_document: int = 50000
) -> None:
    """Write delivery ``file_date`` of every feed below ``root`` in its raw layout."""
    for table, feed in feeds.items():
        rows = delivery_rows(feed, file_date).select(*ddl_columns(FEED_DDL[table]))
        fmt, opts = LAYOUTS[table]
        path = raw_path(root, table)
        if table == "drivers":
            rows = _nested_drivers(rows)
        if opts.get("multiLine"):
            docs = _multiline_documents(rows, rows_per_document)
            # One document per file: each document gets its own folder.
            docs.write.mode("overwrite").partitionBy("_doc").text(path)
        elif fmt == "csv":
            rows.write.mode("overwrite").options(**opts, **CSV_TEXT).csv(path)
        else:
            rows.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def define_raw_tables(spark: SparkSession, namespace: str, root: str, location: str | None = None) -> list[str]:
    """Declare the eight raw tables over ``root`` in ``namespace``, replacing earlier definitions."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}" + (f" LOCATION '{location}'" if location else ""))
    names = []
    for table in TABLES:
        fmt, opts = LAYOUTS[table]
        name = f"{namespace}.{table}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        options = dict(opts)
        if fmt == "csv":
            options.update(CSV_TEXT)
        if table in ("pit_stops", "qualifying"):
            options["recursiveFileLookup"] = "true"
        spark.catalog.createTable(name, path=raw_path(root, table), source=fmt, schema=raw_schema(table), **options)
        names.append(name)
    return names


def read_raw(spark: SparkSession, namespace: str, table: str, flatten: bool = True) -> DataFrame:
    """A raw table; for drivers, ``flatten`` lifts the name struct back into two columns."""
    df = spark.table(f"{namespace}.{table}")
    if table == "drivers" and flatten:
        df = df.select(
            "driver_id", "driver_ref", "number", "code",
            F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"),
            "dob", "nationality", "url",
        )
    return df


def nested_names(raw_drivers: DataFrame) -> DataFrame:
    """driver_id, driver_ref, the name struct and the full name built from its fields."""
    return raw_drivers.select(
        "driver_id", "driver_ref", "name",
        full_name(F.col("name.forename"), F.col("name.surname")).alias("full_name"),
    )


def write_delivery_csv(feeds: dict[str, DataFrame], root: str, file_date: str) -> dict[str, str]:
    """Write one delivery of each feed as headerless CSV files; returns the folder of each."""
    paths = {}
    for table, feed in feeds.items():
        path = f"{root}/{file_date}/{table}"
        delivery_rows(feed, file_date).select(*ddl_columns(FEED_DDL[table])).write.mode("overwrite").options(
            **CSV_TEXT
        ).csv(path)
        paths[table] = path
    return paths


def untyped_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with no schema: every field is text, in columns ``_c0``, ``_c1``, ..."""
    return spark.read.options(**CSV_TEXT).csv(path)


def profile_untyped(table: str, df: DataFrame) -> DataFrame:
    """Per positional column: values present, values that read as numbers, distinct values, min and max text.

    The columns are unpivoted into (column, value) rows and profiled in one
    aggregate, so a wide feed costs one shuffle.
    """
    cols = df.columns
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for i, c in enumerate(cols)])
        ).alias("cell")
    ).select("cell.*")
    return long.groupBy("column_name", "position").agg(
        F.count("value").cast("bigint").alias("non_null"),
        F.count_if(F.col("value").try_cast("double").isNotNull()).cast("bigint").alias("numeric_values"),
        F.approx_count_distinct("value").cast("bigint").alias("approx_distinct"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).select(F.lit(table).alias("table_name"), "column_name", F.col("position").cast("int"), "non_null",
             "numeric_values", "approx_distinct", "min_value", "max_value")

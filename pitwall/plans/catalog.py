"""Tables and views in the session catalog: managed and external tables, tables built
from a query, season partitions reloaded in place, and application-wide views.

Catalog tables let analysts reach the lake with plain SQL. Table names are arguments;
the entry points pick fresh names so that repeated runs never collide.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from pitwall.plans import marts
from pitwall.plans.lake import ALL_TABLES, Lake
from pitwall.plans.loads import lake_after
from pitwall.plans.processed import FIRST_DELIVERY, ProcessedLayer
from pitwall.session import new_run_folder
from pitwall.sources.readers import RawTables

PROCESSED_DB = "processed"
PRESENTATION_DB = "presentation"


class TableExistsError(RuntimeError):
    """A table that must be new already exists."""


def _fresh(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:10]}"


def ensure_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def create_managed_table(df: DataFrame, table: str) -> DataFrame:
    """Save rows as a new managed Parquet table; an existing table is an error and is kept."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        raise TableExistsError(f"table {table} already exists; it was left unchanged")
    try:
        df.write.format("parquet").mode("errorifexists").saveAsTable(table)
    except AnalysisException as err:
        if "ALREADY_EXISTS" in str(err):
            raise TableExistsError(f"table {table} already exists; it was left unchanged") from err
        raise
    return spark.table(table)


def create_external_table(df: DataFrame, table: str, path: str) -> DataFrame:
    """Write Parquet files at ``path`` and register ``table`` over them.

    Dropping the table later leaves the files in place.
    """
    df.write.format("parquet").mode("errorifexists").option("path", path).saveAsTable(table)
    return df.sparkSession.read.parquet(path)


def table_from_query(spark: SparkSession, table: str, query: str, **frames: DataFrame) -> DataFrame:
    """Materialise a SQL query as ``table``, replacing an earlier table of that name.

    The rows are written to a new location first; the table is then created over it or
    switched to it with one catalog update, so readers see the old or the new rows,
    never a half-written table.
    """
    location = new_run_folder(spark, f"table-{table.replace('.', '-')}")
    spark.sql(query, **frames).write.format("parquet").mode("errorifexists").save(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
    return spark.table(table)


def partition_column_last(df: DataFrame, partition_col: str) -> DataFrame:
    """Move the partition column last, as positional inserts into a partitioned table need."""
    return df.select(*[c for c in df.columns if c != partition_col], partition_col)


def reload_partitions(spark: SparkSession, table: str, rows: DataFrame, partition_col: str) -> DataFrame:
    """Drop the partitions present in ``rows`` from ``table``, then append ``rows``.

    Other partitions keep their files. The partition values are listed on the driver:
    one value per partition, a bounded set (seasons).
    """
    values = [r[0] for r in rows.select(partition_col).distinct().collect()]
    for v in values:
        literal = f"'{v}'" if isinstance(v, str) else str(v)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_col} = {literal})")
    partition_column_last(rows, partition_col).write.insertInto(table)
    return spark.table(table)


def register_view(df: DataFrame, name: str, shared: bool = False) -> None:
    """Name a DataFrame for SQL, for this session or (``shared``) every session of the app."""
    if shared:
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createOrReplaceTempView(name)


def register_lake(lake: Lake, databases: dict[str, str] | None = None) -> dict[str, str]:
    """Name all twelve tables of a lake for SQL, one database per layer; returns table -> name.

    Names are views with declared columns and types over the tables' folders, so they show every later
    delivery without being registered again. Tables that no delivery has filled yet are views without
    rows: register the lake again once they are. ``databases`` maps layers to database names.
    """
    spark, names = lake.spark, {}
    databases = databases or {PROCESSED_DB: PROCESSED_DB, PRESENTATION_DB: PRESENTATION_DB}
    for database in databases.values():
        ensure_database(spark, database)
    for table in ALL_TABLES:
        names[table] = f"{databases[lake.layer(table)]}.{table}"
        stored = lake.exists(table)
        columns = [f"CAST({f'`{field.name}`' if stored else 'NULL'} AS {field.dataType.simpleString()}) AS `{field.name}`"
                   for field in lake.declared(table)]
        rows = f"FROM parquet.`{lake.path(table)}`" if stored else "WHERE false"
        spark.sql(f"CREATE OR REPLACE VIEW {names[table]} AS SELECT {', '.join(columns)} {rows}")
    return names


def column_report(spark: SparkSession, layer: str, table: str, name: str) -> DataFrame:
    """A row per column of the named table: its type, the table's rows and those where it is filled."""
    rows = spark.table(name)
    counts = rows.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(F.col(c)).alias(f"filled_{c}") for c in rows.columns])
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(kind.upper()).alias("data_type"),
                                 F.col(f"filled_{c}").alias("filled_rows")) for c, kind in rows.dtypes])
    return counts.select("row_count", F.inline(columns)).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "column_name", "data_type", "row_count", "filled_rows")


# ---------------------------------------------------------------------------------------
# Entry points over a folder of raw feed tables
# ---------------------------------------------------------------------------------------

def _circuits(spark: SparkSession, root: str, file_date: str) -> DataFrame:
    return ProcessedLayer(RawTables(spark, root), file_date).snapshot("circuits")


def save_managed_table(spark, root, file_date=FIRST_DELIVERY, table: str | None = None) -> DataFrame:
    """The processed circuits saved as a new managed table in the processed database."""
    ensure_database(spark, PROCESSED_DB)
    name = table or f"{PROCESSED_DB}.{_fresh('circuits')}"
    return create_managed_table(_circuits(spark, root, file_date), name)


def save_external_table(spark, root, file_date=FIRST_DELIVERY, table: str | None = None,
                        path: str | None = None) -> DataFrame:
    """The processed circuits written at a path and registered as an external table."""
    ensure_database(spark, PROCESSED_DB)
    name = table or f"{PROCESSED_DB}.{_fresh('circuits_external')}"
    location = path or new_run_folder(spark, "external-circuits")
    return create_external_table(_circuits(spark, root, file_date), name, location)


def season_results_table(spark, root, year: int = 2020, table: str | None = None) -> DataFrame:
    """race_results of one season materialised as a table by a SQL query."""
    ensure_database(spark, PRESENTATION_DB)
    name = table or f"{PRESENTATION_DB}.{_fresh('race_results_season')}"
    rr = marts.race_results_report(spark, root)
    query = f"SELECT * FROM {{race_results}} WHERE race_year = {int(year)}"
    return table_from_query(spark, name, query, race_results=rr)


def reload_season_partitions(spark, root, upto: str | None = None, table: str | None = None,
                             base: str = FIRST_DELIVERY) -> DataFrame:
    """Standings refreshed by dropping and re-appending the seasons later deliveries touched.

    The target starts as the driver standings after ``base``; the seasons touched by any
    delivery after ``base`` up to ``upto`` are dropped and their standings after ``upto``
    appended.
    """
    ensure_database(spark, PRESENTATION_DB)
    name = table or f"{PRESENTATION_DB}.{_fresh('driver_standings')}"
    raw = RawTables(spark, root)
    before = marts.driver_standings(marts.race_results_table(ProcessedLayer(raw, base)))
    before.write.format("parquet").partitionBy("race_year").saveAsTable(name)
    layer = ProcessedLayer(raw, upto)
    rows = marts.race_result_rows(layer.kept_results(), layer.snapshots("races"),
                                  layer.snapshots("circuits"), layer.snapshots("drivers"),
                                  layer.snapshots("constructors"))
    touched = rows.where(F.col("file_date") > F.lit(base)).select("race_year").distinct()
    incoming = marts.driver_standings(marts.race_results_table(layer)).join(touched, "race_year", "left_semi")
    out = reload_partitions(spark, name, incoming, "race_year")
    return out.select("race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank")


def global_view_report(spark, root, view: str = "race_results") -> DataFrame:
    """Publish race_results application-wide and summarise it from a second session."""
    register_view(marts.race_results_report(spark, root), view, shared=True)
    other = spark.newSession()
    return other.sql(f"""
        SELECT race_year, count(*) AS result_rows, count(DISTINCT race_id) AS races
        FROM global_temp.{view} GROUP BY race_year""")


def lake_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the loaded lake's tables, read by name: type, rows and filled rows.

    The names are given before the last delivery comes in and keep working after it. The databases are
    new ones for each lake, so that lakes do not take each other's names.
    """
    last = RawTables(spark, root).last_delivery()
    lake, raw = lake_after(spark, root, last, ALL_TABLES, "lake-catalog")
    databases = {layer: _fresh(layer) for layer in (PROCESSED_DB, PRESENTATION_DB)}
    known = [t for t in ALL_TABLES if lake.exists(t)]
    names = register_lake(lake, databases)
    lake.apply_delivery(raw.delivery, last)
    if len(known) < len(ALL_TABLES):
        register_lake(lake, databases)
    return reduce(DataFrame.unionByName, [column_report(spark, lake.layer(t), t, names[t]) for t in ALL_TABLES])


SEASON_RESULTS_TABLE_SQL = "WITH " + marts.sql_common.RACE_RESULTS_CTE + """
SELECT * FROM race_results WHERE race_year = 2020"""

GLOBAL_VIEW_REPORT_SQL = "WITH " + marts.sql_common.RACE_RESULTS_CTE + """
SELECT race_year, count(*) AS result_rows, count(DISTINCT race_id) AS races FROM race_results GROUP BY race_year"""

RELOAD_SEASON_PARTITIONS_SQL = marts.DRIVER_STANDINGS_SQL

_CIRCUITS = """
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, lat AS latitude,
       lng AS longitude, alt AS altitude, '' AS data_source, file_date, CAST(NULL AS TIMESTAMP) AS ingestion_date
FROM raw_circuits WHERE file_date = '2021-03-21'"""
SAVE_MANAGED_TABLE_SQL = _CIRCUITS
SAVE_EXTERNAL_TABLE_SQL = _CIRCUITS

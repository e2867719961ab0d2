"""Register the action log and user tables in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.sources import schemas
from footfall.sources.folders import Folder
from footfall.sources.shop import Shop, read_table, table_path


def register_views(spark: SparkSession, data_dir: str) -> Shop:
    """Register the log, user and task tables in ``data_dir`` as temporary views, without copying data."""
    for table in (schemas.LOG, schemas.USERS, schemas.TASKS):
        read_table(spark, data_dir, table).createOrReplaceTempView(table)
    return Shop.in_catalog(spark)


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, so that the schema can be validated."""
    folder = Folder(spark, table_path(data_dir, table))
    inferred_df = spark.read.parquet(folder.path)
    if folder.last_name("date=*") is None:
        return inferred_df
    # Partition directory names are untyped, and Spark's type inference would convert the date strings to dates.
    return spark.read.schema(
        schemas.to_ddl({**dict(inferred_df.dtypes), "date": "string"})
    ).parquet(folder.path)


def load_warehouse(
    log: DataFrame, users: DataFrame, database: str, location: Folder
) -> Shop:
    """Write the log, partitioned by date, and the users to ``database``, creating the database and tables if needed.

    Only the date partitions present in ``log`` are overwritten. The user table is overwritten in full.
    An empty date is read back as null, since partitioned tables do not distinguish the two.
    """
    log = schemas.enforce_schema(log, schemas.LOG)
    users = schemas.enforce_schema(users, schemas.USERS)
    spark = log.sparkSession
    escaped_uri = location.uri().replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{escaped_uri}'")

    log_table = f"{database}.{schemas.LOG}"
    user_table = f"{database}.{schemas.USERS}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {log_table} ({schemas.to_ddl(schemas.INPUT_TABLES[schemas.LOG])}) USING parquet "
        f"PARTITIONED BY (date) OPTIONS (partitionOverwriteMode 'dynamic') LOCATION '{escaped_uri}/{schemas.LOG}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {user_table} ({schemas.to_ddl(schemas.USER_COLUMNS)}) USING parquet "
        f"LOCATION '{escaped_uri}/{schemas.USERS}'"
    )
    log.select(*schemas.ACTION_COLUMNS, "date").hint(
        "rebalance", "date"
    ).write.insertInto(log_table, overwrite=True)
    users.write.insertInto(user_table, overwrite=True)
    return Shop.in_catalog(spark, database)

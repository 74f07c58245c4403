"""Replace a warehouse table with declared column types, all or nothing.

The new rows are complete before the old table is touched, and a table of the old name stands at
any moment but that of the exchange.  Two targets:

* the Spark catalog (default): the validated rows are written to a fresh folder.  A table with
  the same columns is then pointed to it in one step; one with other columns gives way to a
  table that has been made ready under another name.
* a JDBC database: Spark writes a staging table, each partition over its own connection in
  batches; one transaction then drops the old table and gives its name to the new one.

No index column is ever written: the frame's columns are the table's columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.storage import shared_root, store_and_read


def _ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in column_types.items())


def _spark_type(sql_type: str) -> str:
    t = sql_type.upper()
    if t.startswith("VARCHAR") or t.startswith("CHAR"):
        return "string"
    return sql_type.lower()


def validated(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Cast to the declared types and fail on text longer than a declared VARCHAR length."""
    cols = []
    for name, sql_type in column_types.items():
        col = F.col(f"`{name}`").cast(_spark_type(sql_type))
        t = sql_type.upper()
        if t.startswith("VARCHAR(") or t.startswith("CHAR("):
            limit = int(t[t.index("(") + 1:t.index(")")])
            col = F.when(F.length(col) > limit,
                         F.raise_error(F.lit(f"{name} longer than {limit} characters"))
                         ).otherwise(col)
        cols.append(col.alias(name))
    return df.select(*cols)


def replace_catalog_table(spark: SparkSession, df: DataFrame, table: str,
                          column_types: dict[str, str], root: str | None = None) -> DataFrame:
    """Replace ``table`` (``db.name``) with ``df`` and return the table as read back."""
    root = root or f"{shared_root(spark)}/warehouse"
    path = f"{root}/{table.replace('.', '/')}/{uuid.uuid4().hex}"
    validated(df, column_types).write.mode("errorifexists").parquet(path)
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")
    declared = [(name, sql_type.lower().replace(" ", "")) for name, sql_type in column_types.items()]
    if spark.catalog.tableExists(table) and declared == [tuple(row)[:2] for row in spark.sql(f"DESCRIBE TABLE {table}").collect()]:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        ready = _staging(table)
        spark.sql(f"CREATE TABLE {ready} ({_ddl(column_types)}) USING parquet LOCATION '{path}'")
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"ALTER TABLE {ready} RENAME TO {table}")
    return spark.table(table)


def _staging(table: str) -> str:
    return f"{table}_new_{uuid.uuid4().hex[:12]}"


def connect(spark: SparkSession, url: str, properties: dict[str, str]):
    """A JDBC connection from Spark's own driver process."""
    jvm = spark.sparkContext._jvm
    if "driver" in properties:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(properties["driver"])
    login = jvm.java.util.Properties()
    for key, value in properties.items():
        login.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(url, login)


def in_one_transaction(connection, statements: list[str]) -> None:
    """Run all ``statements`` or none, and close the connection."""
    try:
        connection.setAutoCommit(False)
        try:
            for sql in statements:
                connection.createStatement().execute(sql)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
    finally:
        connection.close()


def swap(table: str, staging: str) -> list[str]:
    """Statements that put ``staging`` in the place of ``table``."""
    return [f"DROP TABLE IF EXISTS {table}", f"ALTER TABLE {staging} RENAME TO {table.rpartition('.')[2]}"]


def write_jdbc(rows: DataFrame, table: str, column_types: dict[str, str], url: str, properties: dict[str, str],
               batch_size: int) -> None:
    """Create ``table`` with the declared column types and insert ``rows`` in batches."""
    (rows.write.format("jdbc").mode("errorifexists").options(**properties)
     .option("url", url).option("dbtable", table).option("batchsize", batch_size)
     .option("createTableColumnTypes", ", ".join(f"{c} {t}" for c, t in column_types.items())).save())


def replace_jdbc_table(df: DataFrame, table: str, column_types: dict[str, str],
                       url: str, properties: dict[str, str] | None = None,
                       batch_size: int = 1000, num_partitions: int | None = None,
                       write=write_jdbc, connect=connect) -> None:
    """Replace ``table`` over JDBC by a staging table that takes its name in one transaction.

    The rows are cast, length-checked and stored before the database is reached.  If writing or
    the exchange fails, the old table still stands and the staging table is dropped.  The
    database must allow table definitions inside transactions, as PostgreSQL does.
    """
    spark, properties, staging = df.sparkSession, properties or {}, _staging(table)
    out = store_and_read(validated(df, column_types), "jdbc-rows")
    try:
        write(out.repartition(num_partitions) if num_partitions else out, staging, column_types, url, properties, batch_size)
        in_one_transaction(connect(spark, url, properties), swap(table, staging))
    except Exception as failure:
        try:
            in_one_transaction(connect(spark, url, properties), [f"DROP TABLE IF EXISTS {staging}"])
        except Exception as second:
            failure.add_note(f"{staging} may be left over: {second}")
        raise

"""Reading tables by name with their declared schemas.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Reads always pass
the declared schema, so Spark neither infers types nor merges footers, and
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.sources.schemas import TABLE_DDL, schema_of


FOOTERS_AT_ONCE = 32


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class Tables:
    """Lazy, memoized access to the tables of one folder: ``Tables(spark, root).payments``."""

    def __init__(self, spark: SparkSession, root: str,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def verify_schema(spark: SparkSession, root: str, name: str) -> None:
    """Raise ``SchemaMismatch`` if any file's columns or types are not the declared ones.

    Spark reads the footers of all files in parallel and merges their schemas.
    That hides a column that only some files lack, so each file is asked for its
    own columns as well.
    """
    try:
        found = spark.read.option("mergeSchema", "true").parquet(table_path(root, name)).schema
    except Py4JJavaError as e:
        if "CANNOT_MERGE" not in str(e.java_exception):
            raise
        raise SchemaMismatch(f"{name}: files differ: {e.java_exception.getMessage()}") from e
    declared = schema_of(name)
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: declared {want}, file has {got}")
    files = spark.read.schema(declared).parquet(table_path(root, name)).inputFiles()
    if len(files) > 1:
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            for file, columns in zip(files, pool.map(lambda f: _file_columns(spark, f), files)):
                if lacking := set(declared.names) - columns:
                    raise SchemaMismatch(f"{name}: {file} lacks {sorted(lacking)}")


def _file_columns(spark: SparkSession, file: str) -> set[str]:
    """Column names in one Parquet file's footer."""
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)), spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        return {field.getName() for field in reader.getFileMetaData().getSchema().getFields()}
    finally:
        reader.close()


def load_tables(spark: SparkSession, root: str, names: list[str] | None = None
                ) -> tuple[SparkSession, DataFrame]:
    """Load tables into a fresh session's temp views and report what was loaded.

    Returns the isolated session (its temp views are invisible to other
    sessions sharing the same SparkContext) and a report with one row per
    table: ``table_name``, ``n_rows`` (all rows, repeats included) and
    ``n_columns`` (declared columns).  A schema mismatch fails the job.
    """
    names = list(names or TABLE_DDL)
    isolated = spark.newSession()
    isolated.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    reports = []
    for name in names:
        verify_schema(spark, root, name)
        frame = read_table(isolated, root, name)
        frame.createOrReplaceTempView(name)
        reports.append(
            frame.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.col("n_rows"),
                F.lit(len(schema_of(name).fields)).cast("int").alias("n_columns")))
    report = reduce(DataFrame.unionByName, reports)
    return isolated, report

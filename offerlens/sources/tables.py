"""Read source tables using their declared schemas.

A table is the Parquet file or directory ``<data_dir>/<name>.parquet``. If that path does not exist, batch
reads fall back to a stage of the same name, so one job's output directory can be another batch job's input.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from offerlens.functions import finite, is_in, literal, quote, strict_date
from offerlens.sources.files import FileStore
from offerlens.sources.schemas import BILLING_MONTH, RAW_TABLES, SCHEMAS
from offerlens.sources.stages import Stage, StageStore

# By default, Spark silently skips files over a week older than the newest, which can affect restored or moved files.
_MAX_FILE_AGE = "3650000d"


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read a raw source table, or selected files from :func:`list_table_files`. Undeclared columns are dropped."""
    if files is not None and not files:
        return create_local_table(spark, [], SCHEMAS[name])
    stage = _find_committed_stage(spark, data_dir, name)
    path = table_path(data_dir, name)
    if stage is None:
        _check_schema(spark.read.parquet(*files or [path]), name, path)
        return spark.read.schema(_schema_ddl(name)).parquet(*files or [path])
    df = stage.read()
    if (BILLING_MONTH, "date") in df.dtypes:
        df = df.withColumn(BILLING_MONTH, expr(f"string({BILLING_MONTH})"))
    _check_schema(df, name, stage.path)
    return df.select(*SCHEMAS[name])


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Read multiple source tables, by default contracts, monthly usage and interactions."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_scores(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Read the stored model scores, filtered to ``splits`` if any are given."""
    scores_df = read_table(spark, data_dir, "model_scores")
    return scores_df.filter(is_in("split", splits)) if splits else scores_df


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a stream of existing and newly arriving files."""
    path = table_path(data_dir, name)
    if FileStore(spark, path).has_data():
        _check_schema(spark.read.parquet(path), name, path)
    return read_file_stream(spark, path, _schema_ddl(name), files_per_batch)


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory. Each file is read once, regardless of its modification time."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts directories and globs, so match a single file with a glob pattern.
    parent, separator, name = path.rpartition("/")
    return reader.parquet(
        f"{parent}{separator}{{{name}}}" if FileStore(spark, path).is_file() else path
    )


def compute_table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads only metadata."""
    if stage := _find_committed_stage(spark, data_dir, name):
        return f"{name}:{stage.head().batch}"
    agg_exprs = "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    n_files, digest = (
        _read_file_listing(spark, data_dir, name).selectExpr(*agg_exprs).first()
    )
    return f"{name}:{n_files}:{digest}"


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Return a table's file paths, keyed by a fingerprint that changes on rewrite. A stage counts as one file."""
    if stage := _find_committed_stage(spark, data_dir, name):
        return {stage.head().batch: stage.path}
    fingerprint_expr = (
        "md5(concat_ws(' ', path, length, unix_millis(modificationTime)))"
    )
    return dict(
        _read_file_listing(spark, data_dir, name)
        .selectExpr(fingerprint_expr, "path")
        .collect()
    )


def clean_table(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null and parse the billing month as a date. Other values are unchanged."""
    column_exprs = {
        name: finite(quote(name))
        for name, dtype in df.dtypes
        if dtype in ("double", "float")
    }
    if (BILLING_MONTH, "string") in df.dtypes:
        column_exprs[BILLING_MONTH] = strict_date(BILLING_MONTH)
    return df.withColumns(
        {name: expr(expression) for name, expression in column_exprs.items()}
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of settings or results, inlined in the query plan to avoid starting a Python worker."""
    row_literals = [f"({', '.join(map(literal, row))})" for row in rows]
    columns_sql = ", ".join(
        f"CAST(col{i} AS {dtype}) AS {quote(name)}"
        for i, (name, dtype) in enumerate(schema.items(), 1)
    )
    values_sql = (
        ", ".join(row_literals)
        if row_literals
        else f"({', '.join(['NULL'] * len(schema))}) WHERE false"
    )
    return spark.sql(f"SELECT {columns_sql} FROM VALUES {values_sql}").coalesce(1)


def _schema_ddl(name: str) -> str:
    return ", ".join(
        f"{quote(column)} {dtype}" for column, dtype in SCHEMAS[name].items()
    )


def _read_file_listing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_path(data_dir, name))
    )


def _find_committed_stage(
    spark: SparkSession, data_dir: str, name: str
) -> Stage | None:
    if FileStore(spark, table_path(data_dir, name)).exists():
        return None
    stage = StageStore(spark, data_dir).stage(name)
    return stage if stage.head() else None


def _check_schema(df: DataFrame, name: str, path: str) -> None:
    """Fail fast on a schema mismatch. With an explicit schema, Spark would silently read missing columns as null."""
    actual_types = dict(df.dtypes)
    errors = []
    for column, expected_type in SCHEMAS[name].items():
        if column not in actual_types:
            errors.append(f"column {column} is missing")
        elif actual_types[column].removesuffix("_ntz") != expected_type.removesuffix(
            "_ntz"
        ):
            errors.append(
                f"column {column} is {actual_types[column]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"table {name} at {path}: {'; '.join(errors)}")

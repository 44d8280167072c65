"""Publish results to downstream teams as versioned catalog tables or exports with an audit trail."""

from __future__ import annotations

import hashlib
import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from offerlens.functions import is_in, named, quote
from offerlens.sources.stages import Stage, StageStore
from offerlens.sources.tables import create_local_table

log = logging.getLogger(__name__)

# Each exported table is a directory listed by name; a much higher count suggests the wrong partition column.
MAX_EXPORTED_TABLES = 10_000

_RELATION_NAME_PATTERN = re.compile(r"(\w+\.){0,2}[A-Za-z]\w*", re.ASCII)


def versioned_name(name: str, version: int) -> str:
    """Return the table name for the given version of a relation."""
    return f"{name}_v{version}"


def is_view(spark: SparkSession, name: str) -> bool:
    """Return whether an existing catalog relation is a view."""
    return spark.catalog.getTable(name).tableType == "VIEW"


def publish_version(
    store: StageStore,
    df: DataFrame,
    name: str,
    version: int,
    latest: int,
    replace_table: bool = False,
) -> None:
    """Publish ``df`` as the catalog table ``<name>_v<version>``, with its data files in ``store``.

    The view ``name`` is updated to point to the table only if this is the ``latest`` version. An existing
    table with the view's name is replaced only if ``replace_table`` is set, and its files are preserved.
    """
    if not _RELATION_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"not a plain table name: {name!r}")
    spark = store.spark
    table = versioned_name(name, version)
    has_name_conflict = (
        version == latest
        and spark.catalog.tableExists(name)
        and not is_view(spark, name)
    )
    if has_name_conflict and not replace_table:
        raise ValueError(
            f"{name} is a table; pass replace_table=True to let the view take its name"
        )
    _publish_table(store.stage(table.replace(".", "_")), df, table)
    if has_name_conflict:
        _drop_or_rename_table(spark, name)
    if version == latest:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")


def export_with_audit(
    stage: Stage,
    df: DataFrame,
    column: str,
    owners: DataFrame,
    definition: str,
    max_tables: int = MAX_EXPORTED_TABLES,
) -> DataFrame:
    """Write one Parquet table per value of ``column`` in ``owners``, in a single pass over ``df``.

    ``owners`` must contain that column and ``owner_team``. Returns one audit row per table, including empty
    tables, with ``rows_written`` (counted from the output files), ``owner_team``, ``definition_text`` and
    ``location``. Raises ValueError before writing if ``owners`` lists more than ``max_tables`` values.
    """
    team_by_value = dict(
        owners.select(quote(column), "owner_team").take(max_tables + 1)
    )
    if len(team_by_value) > max_tables:
        raise ValueError(
            f"refusing to export more than {max_tables} separate tables; raise max_tables to allow it"
        )
    schema = {column: dict(owners.dtypes)[column]} | dict.fromkeys(
        ["table", "owner_team", "definition_text"], "string"
    )
    metadata_rows = [
        (v, _safe_table_name(v), team or None, f"{definition}, where {column} is {v!r}")
        for v, team in team_by_value.items()
    ]
    metadata_df = create_local_table(stage.spark, metadata_rows, schema)

    export_df = df.filter(is_in(quote(column), team_by_value)).join(
        broadcast(metadata_df.select(quote(column), "table")), column
    )
    stage.replace_partitions(
        export_df.select(*map(quote, df.columns), "table"),
        "table",
        clear=lambda name: True,
        even_if_empty=map(_safe_table_name, team_by_value),
    )
    counts_df = stage.read().groupBy("table").count()
    table_locations = [
        (location.rpartition("=")[2], location) for location in stage.locations()
    ]
    audit_df = metadata_df.join(
        create_local_table(
            stage.spark, table_locations, {"table": "string", "location": "string"}
        ),
        "table",
    )
    return audit_df.join(counts_df, "table", "left").select(
        quote(column),
        *named(rows_written="coalesce(count, 0)"),
        "owner_team",
        "definition_text",
        "location",
    )


def _drop_or_rename_table(spark: SparkSession, table: str) -> None:
    """Drop an external table, or rename a managed table because dropping it would delete its files."""
    if spark.catalog.getTable(table).tableType == "MANAGED":
        backup_name = f"{table}_replaced_{uuid.uuid4().hex[:8]}"
        spark.sql(f"ALTER TABLE {table} RENAME TO {backup_name}")
        log.warning(
            "the managed table %s is now called %s; drop it once it is no longer needed",
            table,
            backup_name,
        )
    else:
        spark.sql(f"DROP TABLE {table}")


def _publish_table(stage: Stage, df: DataFrame, table: str) -> None:
    """Write the data files before updating the catalog, so the table stays available to readers."""
    spark = stage.spark
    table_exists = spark.catalog.tableExists(table)
    if table_exists and spark.table(table).dtypes != df.dtypes:
        raise ValueError(
            f"{table} was published with other columns; a new schema needs a new version"
        )
    schema = stage.write(df).schema
    (location,) = stage.locations()
    if table_exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {{location}}", location=location)
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet", schema=schema)


def _safe_table_name(value: object) -> str:
    """Return a readable directory name. A hash suffix separates values that differ only by case or punctuation."""
    slug = re.sub(r"[^a-z0-9]+", "_", str(value).lower())[:64]
    return f"{slug}_{hashlib.sha256(str(value).encode()).hexdigest()[:16]}"

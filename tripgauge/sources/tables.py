"""Batch and streaming Parquet readers that apply the declared schemas."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripgauge.errors import MissingInputError, SchemaError
from tripgauge.sources.folders import Folder


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``SchemaError`` if any required columns are missing, listing all of them."""
    actual_columns = set(df.columns)
    if missing := [name for name in columns if name not in actual_columns]:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise ``SchemaError`` listing any declared columns that are missing or of the wrong type."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaError(f"in {table_name}, {'; '.join(mismatches)}")


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, inferring the schema from its files."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(f"there is no table at {path}") from error
        raise


def read_table(
    spark: SparkSession, path: str, schema: StructType, *, keep_others: bool = False
) -> DataFrame:
    """Read a table's declared columns, plus any extra columns if ``keep_others`` is set.

    Spark would silently read a missing column as nulls, so column names are validated first.
    """
    inferred_df = read_with_inferred_schema(spark, path)
    require_columns(inferred_df, schema.names, path)
    if keep_others:
        declared_fields = {field.name: field for field in schema}
        schema = StructType(
            [declared_fields.get(field.name, field) for field in inferred_df.schema]
        )
    return spark.read.schema(schema).parquet(path)


def read_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_trigger: int = 0
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a streaming DataFrame."""
    source = Folder(spark, path)
    if not source.exists():
        raise MissingInputError(f"there is no folder or table at {path}")
    with suppress(MissingInputError):  # The first file may not have arrived yet.
        require_columns(read_with_inferred_schema(spark, path), schema.names, path)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if source.is_file():
        # The file source only accepts directories and glob patterns.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, "{" + name + "}")
    return reader.parquet(path)


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List each data file's ``path``, ``length`` and ``modificationTime`` without opening it."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.drop("content")

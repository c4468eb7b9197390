"""Scans of the raw tables (one Parquet file or folder per table)."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.sources.schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """Raised when files on disk do not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A pattern that matches just the table, be it one file or a folder of part files; a stream takes no single file by name."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def check_schema(found: StructType, declared: StructType, where: str) -> None:
    """Fail unless every declared column exists in ``found`` with the same type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns and types of each file, as text, from its footer alone."""
    from pyarrow.fs import FileSystem
    from pyarrow.parquet import read_schema

    for batch in batches:
        columns = []
        for file in batch["file"].to_pylist():
            system, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
            with system.open_input_file(path) as source:
                columns.append(str(read_schema(source).remove_metadata()))
        yield pa.RecordBatch.from_arrays([batch["file"], pa.array(columns, pa.string())], ["file", "columns"])


def check_files(spark: SparkSession, path: str, declared: StructType) -> None:
    """Fail unless every file of the table at ``path`` has the declared columns and types.

    Tasks read the footers; then one file of each kind found is compared with
    the declaration, so the driver looks at as many files as there are
    different schemas.
    """
    files = spark.read.parquet(path).inputFiles()
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(1 + len(files) // 100)
    kinds = listed.mapInArrow(_footers, "file string, columns string").groupBy("columns").agg(F.min("file").alias("file"))
    for kind in kinds.collect():
        file = unquote(kind.file)
        check_schema(spark.read.parquet(file).schema, declared, file)


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, strict: bool = False
) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema.

    With ``strict=True`` the footer of every file is checked against the declaration
    first and a :class:`SchemaMismatch` is raised on any difference, so a load
    never silently reads NULLs for a renamed or retyped column.
    """
    declared = RAW_TABLES[name]
    path = table_path(data_dir, name)
    if strict:
        check_files(spark, path, declared)
    return spark.read.schema(declared).parquet(path)

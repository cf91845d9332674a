"""Readers for the input tables, each with its fixed schema.

Tables live in one folder as ``<name>.parquet`` (a file or a folder of
files). Reading with an explicit schema means no inference pass and no type
drift. Columns are selected by name, so the scan reads only what each job
asks for.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from payledger.schemas import LEDGER, TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` from ``tables_dir``, read with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


class SchemaDrift(ValueError):
    """The stored ledger schema differs from the fixed nine-column layout."""


def _field(name: str, kind: pa.DataType, physical: str) -> T.StructField:
    """A file's column as Spark reads it; timestamps stored as INT96 are instants although Arrow shows no zone."""
    local = pa.types.is_timestamp(kind) and kind.tz is None and physical != "INT96"
    return T.StructField(name, T.TimestampNTZType() if local else from_arrow_type(kind))


def stored_schemas(spark: SparkSession, path: str) -> list[tuple[str, T.StructType]]:
    """(one file, its columns) for each different schema among the Parquet files under ``path``.

    Every file's footer is read, in tasks; only the different schemas come
    back. Partition columns are in folder names, not in files.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
        .load(path).select("path")  # the content is not read
    )

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name in batch.column("path").to_pylist():
                system, inner = FileSystem.from_uri(re.sub("^file:/*", "file:///", name))
                with system.open_input_file(inner) as source:
                    file = ParquetFile(source)
                    columns = [
                        _field(own.name, own.type, next((c.physical_type for c in map(file.schema.column, range(len(file.schema)))
                                                         if c.path == own.name), ""))
                        for own in file.schema_arrow
                    ]
                    found.append(T.StructType(columns).json())
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(found, pa.string())], ["path", "columns"])

    different = files.mapInArrow(footers, "path string, columns string").groupBy("columns").agg(F.min("path").alias("path"))
    return [(row["path"], T.StructType.fromJson(json.loads(row["columns"]))) for row in different.orderBy("path").collect()]


def schema_drift(stored: T.StructType, expected: T.StructType = LEDGER) -> list[str]:
    """Differences in column names, order and types; nullability is ignored."""
    problems = []
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if [n for n, _ in got] != [n for n, _ in want]:
        problems.append(f"columns {[n for n, _ in got]} != {[n for n, _ in want]}")
    for (gn, gt), (wn, wt) in zip(got, want):
        if gn == wn and gt != wt:
            problems.append(f"{gn}: {gt} != {wt}")
    return problems


def scan_orders(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``, after checking the schema of each of its files; raises ``SchemaDrift`` on any drift."""
    found = stored_schemas(spark, path)
    problems = [f"{file}: {problem}" for file, stored in found for problem in schema_drift(stored)]
    if problems or not found:
        raise SchemaDrift("; ".join(problems) or f"no Parquet files under {path}")
    return spark.read.schema(LEDGER).parquet(path).select(*[f.name for f in LEDGER.fields])

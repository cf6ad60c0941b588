"""Read the marketplace exports with their declared schemas.

Columns are bound by name and cast to the declared types, so reordered or extra columns
in an export do not shift values. A missing export is logged and skipped; jobs that need
it report that instead of failing half way.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake import schemas

log = logging.getLogger(__name__)


@dataclass
class RawTables:
    """Named raw tables of one export folder; absent exports are listed in ``missing``."""

    frames: dict[str, DataFrame] = field(default_factory=dict)
    missing: list[str] = field(default_factory=list)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.frames:
            raise KeyError(f"export {name!r} is not available (missing: {self.missing})")
        return self.frames[name]

    def __contains__(self, name: str) -> bool:
        return name in self.frames

    def get(self, name: str) -> DataFrame | None:
        return self.frames.get(name)


def _bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, casting text to the declared type; absent ones are NULL."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.col(src).cast("string").alias(f.name))
        else:
            cols.append(F.col(src).try_cast(f.dataType).alias(f.name))
    return df.select(cols)


# Exports whose quoted values can hold line breaks.
FREE_TEXT = {"order_reviews"}


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    multi_line: bool = False,
) -> DataFrame:
    """Read one table at ``path`` in ``fmt`` (parquet or csv) with the declared ``schema``.

    CSV quotes are doubled inside quoted values. ``multi_line`` lets quoted values hold line
    breaks, at the price of one task per file.

    Raises ``FileNotFoundError`` when the path does not exist.
    """
    try:
        if fmt == "parquet":
            df = spark.read.schema(schema).parquet(path)
        elif fmt == "csv":
            # Every column is read as text and then bound by header name, never by position:
            # inference would drop leading zeros of phones and postcodes.
            raw = spark.read.option("header", True).option("inferSchema", False) \
                .option("escape", '"').option("multiLine", multi_line).csv(path)
            df = _bind_by_name(raw, schema)
        else:
            raise ValueError(f"unsupported format {fmt!r}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(path) from exc
        raise
    return df


def read_exports(
    spark: SparkSession,
    directory: str,
    fmt: str = "parquet",
    names: Iterable[str] | None = None,
    table_schemas: Mapping[str, T.StructType] | None = None,
) -> RawTables:
    """Read the named exports (default: the seven exports and both lookups) from ``directory``.

    Each table is expected at ``<directory>/<name>.<fmt>``. Missing tables are logged,
    skipped and listed in ``RawTables.missing``.
    """
    table_schemas = dict(table_schemas or schemas.ALL_TABLES)
    wanted = list(names) if names is not None else list(table_schemas)
    out = RawTables()
    base = directory.rstrip("/")
    for name in wanted:
        path = f"{base}/{name}.{fmt}"
        try:
            out.frames[name] = read_table(spark, path, table_schemas[name], fmt, multi_line=name in FREE_TEXT)
        except FileNotFoundError:
            log.warning("export %s not found at %s; skipped", name, path)
            out.missing.append(name)
    return out

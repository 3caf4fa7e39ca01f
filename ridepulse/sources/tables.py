"""Reading source tables under their declared schemas.

A source is any Parquet path (file or folder).  Its footer schema is compared
with the declared ``StructType`` before any data is read: a missing column or a
changed type raises :class:`SchemaMismatch`.  The scan then selects the declared
columns only, so later projections prune further and filters push down.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridepulse import schemas


class SchemaMismatch(ValueError):
    """A source does not carry the declared columns and types."""


def _compatible(declared: T.DataType, found: T.DataType) -> bool:
    if declared == found:
        return True
    # Parquet written without a zone reads as timestamp_ntz; both hold UTC micros.
    if isinstance(declared, T.TimestampType) and isinstance(found, T.TimestampNTZType):
        return True
    return False


def validate_schema(df: DataFrame, declared: T.StructType, name: str = "source") -> DataFrame:
    """Check ``df`` against ``declared`` and return it projected to the declared columns.

    Columns are matched by exact name.  Extra columns are allowed and dropped.
    A timestamp without zone is cast to a zoned timestamp (both hold UTC).
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name} ({f.dataType.simpleString()})")
        elif not _compatible(f.dataType, found[f.name]):
            problems.append(
                f"column {f.name} is {found[f.name].simpleString()}, expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    cols = []
    for f in declared.fields:
        if found[f.name] == f.dataType:
            cols.append(df[f.name])
        else:
            cols.append(df[f.name].cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_source(spark: SparkSession, path: str, declared: T.StructType, name: str | None = None) -> DataFrame:
    """Read a Parquet source and validate it against ``declared``."""
    df = spark.read.parquet(path)
    return validate_schema(df, declared, name or os.path.basename(path.rstrip("/")))


@dataclass
class Sources:
    """The source tables of one run, read lazily from a folder of Parquet tables.

    ``folder`` holds ``<name>.parquet`` for each table; ``overrides`` replaces
    any table with a DataFrame (a stream's micro-batch, a CSV or JDBC read, a
    test fixture).  Every table is validated against its declared schema.
    """

    spark: SparkSession
    folder: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name in self._cache:
            return self._cache[name]
        declared = schemas.SOURCES[name]
        if name in self.overrides:
            df = validate_schema(self.overrides[name], declared, name)
        elif self.folder is not None:
            df = read_source(self.spark, os.path.join(self.folder, f"{name}.parquet"), declared, name)
        else:
            raise KeyError(f"no source for table {name}")
        self._cache[name] = df
        return df

    @property
    def riders(self) -> DataFrame:
        return self.table("riders")

    @property
    def searches(self) -> DataFrame:
        return self.table("searches")

    @property
    def provider_searches(self) -> DataFrame:
        return self.table("provider_searches")

    @property
    def search_tries(self) -> DataFrame:
        return self.table("search_tries")

    @property
    def bookings(self) -> DataFrame:
        return self.table("bookings")

    @property
    def cancellations(self) -> DataFrame:
        return self.table("cancellations")

    @property
    def rides(self) -> DataFrame:
        return self.table("rides")

    @property
    def search_cities(self) -> DataFrame:
        return self.table("search_cities")

    @property
    def booking_searches(self) -> DataFrame:
        return self.table("booking_searches")

    @property
    def stored_profile(self) -> DataFrame:
        return self.table("stored_profile")

    def with_tables(self, **tables: DataFrame) -> "Sources":
        """A copy with some tables replaced."""
        merged = dict(self.overrides)
        merged.update(tables)
        return Sources(self.spark, self.folder, merged)

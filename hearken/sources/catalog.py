"""Declared schemas of the seven source tables and a validating reader.

The transactional database is extracted weekly into one table per entity.
Each reader states the columns and types it needs; a table that lacks a
required column, or carries one of an incompatible type, is rejected before
any job runs.  Extra columns are ignored, and column pruning still applies:
a job that needs two columns reads two columns.

Timestamps are local clock times without a zone (``timestamp_ntz``).  A
source that stores them as zoned ``timestamp`` is accepted and converted, so
month boundaries do not move with the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, S, D, TS = (T.LongType(), T.IntegerType(), T.StringType(), T.DateType(),
                  T.TimestampNTZType())


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "channel": _schema(("id", L), ("name", S)),
    "partner": _schema(("id", L), ("channel_id", L), ("name", S), ("created_on", TS)),
    "programseq": _schema(("id", L), ("program_id", L), ("sequence_index", I), ("week", I),
                          ("day", I)),
    "content": _schema(("id", L), ("duration_secs", I), ("language", S), ("title", S)),
    "users": _schema(("id", L), ("partner_id", L), ("created_on", TS), ("language", S)),
    "experience": _schema(("id", L), ("user_id", L), ("program_id", L),
                          ("provider_number", S), ("phone", S), ("start_date", D),
                          ("created_on", TS)),
    "campaign": _schema(("id", L), ("experience_id", L), ("user_id", L), ("program_id", L),
                        ("programseq_id", L), ("content_id", L), ("deploy_datetime", TS),
                        ("attempted_timestamp", TS), ("call_start_time", TS),
                        ("call_end_time", TS), ("status", S), ("listen_secs", I),
                        ("updated_on", TS)),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Tables that only some jobs read; an extract may lack them.
EXTRA_SCHEMAS: dict[str, T.StructType] = {
    "planned_call": _schema(("id", L), ("user_id", L), ("program_id", L), ("programseq_id", L),
                            ("planned_date", D)),
    "listen_correction": _schema(("id", L), ("call_id", L), ("listen_secs_corrected", I),
                                 ("corrected_on", TS)),
}
SCHEMAS = SOURCE_SCHEMAS | EXTRA_SCHEMAS

# Columns every job needs; the rest of each schema is documented but optional.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "channel": ("id", "name"),
    "partner": ("id", "channel_id"),
    "programseq": ("id", "program_id", "sequence_index"),
    "content": ("id", "duration_secs"),
    "users": ("id", "partner_id", "created_on"),
    "experience": ("user_id", "program_id", "start_date"),
    "campaign": ("id", "user_id", "program_id", "programseq_id", "content_id",
                 "deploy_datetime", "status", "listen_secs", "updated_on"),
} | {name: tuple(schema.names) for name, schema in EXTRA_SCHEMAS.items()}

# Stored types that convert losslessly to each declared type.
_COMPATIBLE: dict[type, tuple[type, ...]] = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.StringType: (T.StringType, T.VarcharType, T.CharType),
    T.DateType: (T.DateType,),
    T.TimestampNTZType: (T.TimestampNTZType, T.TimestampType),
}


class SchemaMismatch(ValueError):
    """A source table lacks a required column or stores it with another type."""


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    return isinstance(stored, _COMPATIBLE.get(type(declared), (type(declared),)))


def _source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: T.StructType, strict: bool = False) -> list[str]:
    """Return the declared columns present in ``stored``.

    Raises ``SchemaMismatch`` when a required column is missing (or, with
    ``strict``, any declared column), or when a present column has a type
    that does not convert to the declared one.
    """
    declared = SCHEMAS[name]
    have = {f.name.lower(): f for f in stored.fields}
    present, problems = [], []
    required = set(f.name for f in declared.fields) if strict else set(REQUIRED_COLUMNS[name])
    for f in declared.fields:
        got = have.get(f.name.lower())
        if got is None:
            if f.name in required:
                problems.append(f"{name}.{f.name} is missing")
            continue
        if not _compatible(f.dataType, got.dataType):
            problems.append(f"{name}.{f.name} is {got.dataType.simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
            continue
        present.append(f.name)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return present


def read_source(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read one source table under its declared schema.

    The stored schema is taken from the file footers (no data is scanned),
    checked, and every declared column is cast to its declared type.  Optional
    columns that are absent come back as typed NULLs.
    """
    return declare(spark.read.parquet(_source_path(root, name)), name, strict)


def declare(raw: DataFrame, name: str, strict: bool = False) -> DataFrame:
    """Check ``raw`` against the declared schema of ``name`` and select it typed."""
    present = check_schema(name, raw.schema, strict=strict)
    types = {f.name.lower(): f.dataType for f in raw.schema.fields}
    cols = []
    for f in SCHEMAS[name].fields:
        if f.name in present:
            c = F.col(f.name)
            stored = types[f.name.lower()]
            cols.append((c if stored == f.dataType else c.cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


@dataclass
class SourceTables:
    """The seven source tables of one extract, read lazily under declared schemas."""

    spark: SparkSession
    root: str
    strict: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown source table {name!r}")
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.root, name, strict=self.strict)
        return self._cache[name]

    def declared(self, name: str) -> DataFrame:
        """The table with every declared column required, not just the used ones."""
        return read_source(self.spark, self.root, name, strict=True)

    def path(self, name: str) -> str:
        return _source_path(self.root, name)

    def validate(self) -> None:
        """Check every table's schema without reading data."""
        for name in SOURCE_SCHEMAS:
            self.table(name)

    def register_views(self, prefix: str = "") -> list[str]:
        """Name every source table as a temporary view, for ``spark.sql`` users."""
        names = []
        for name in SOURCE_SCHEMAS:
            self.table(name).createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return names

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

"""Reading the input tables from a chosen kind of store.

``read_table(spark, location, name, source_type)`` returns the table with its
declared schema.  The default store is a folder of Parquet tables
(``<location>/<name>.parquet``); CSV, JSON and ORC folders, catalog tables and
JDBC databases are the other kinds.  An unknown kind, or a missing table,
stops the job before any work with a message naming it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.constants import FEATURES, KEY, LABEL
from returnrisk.functions.columns import nan_to_null
from returnrisk.operators.preparation import check_columns
from returnrisk.sources.schemas import SCHEMAS

FILE_TYPES = ("parquet", "orc", "csv", "json")
SOURCE_TYPES = FILE_TYPES + ("table", "jdbc")
#: Columns that scoring and its exports add.
SCORE_COLUMNS = ("position", "fraud_probability", "fraud_prediction")


class MissingSourceError(FileNotFoundError):
    """The named table or source does not exist."""


def check_source_type(source_type: str) -> str:
    if source_type not in SOURCE_TYPES:
        raise ValueError(
            f"unknown source type {source_type!r}; expected one of {', '.join(SOURCE_TYPES)}"
        )
    return source_type


def read_table(
    spark: SparkSession,
    location: str,
    name: str,
    source_type: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read table ``name`` with its declared schema.

    ``location`` is a folder for file stores, a database name for catalog
    tables (may be empty), or a JDBC URL.  Double columns have NaN turned
    into NULL on entry, since NaN means "not recorded" in every table.
    """
    check_source_type(source_type)
    schema = SCHEMAS[name]
    options = dict(options or {})
    try:
        if source_type in FILE_TYPES:
            path = f"{location.rstrip('/')}/{name}.{source_type}"
            reader = spark.read.options(**options)
            # CSV columns are matched by the names in the header; a declared schema would match them by place.
            reader = reader.option("header", "true") if source_type == "csv" else reader.schema(schema)
            df = reader.format(source_type).load(path)
        elif source_type == "table":
            full = f"{location}.{name}" if location else name
            df = spark.table(full)
        else:
            df = (
                spark.read.format("jdbc")
                .option("url", location)
                .option("dbtable", name)
                .options(**options)
                .load()
            )
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"table {name!r} at {location!r} lacks columns: {', '.join(missing)}")
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "TABLE_OR_VIEW_NOT_FOUND" in str(err):
            raise MissingSourceError(f"table {name!r} not found at {location!r}") from err
        raise
    return _nan_as_null(df)


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Return features from a CSV file with a header line, or a folder of such files.

    Columns are found by the exact name in the header, in any order.  All twelve
    model features must be there, or the read stops and names the missing ones.
    The item key, the label and any further columns are optional and kept.
    Features become doubles, with empty text and NaN as NULL; further
    columns stay text.  The result has the key, the label and the features
    first, in the order of the model, then the rest as in the file.  A further
    column gets ``_in_file`` after its name where Spark would take it for another
    column or for one that scoring adds.
    """
    reader = spark.read.option("escape", '"')
    first = reader.csv(path).first()
    header = [c or "" for c in first] if first else []
    check_columns(header)
    # Names that differ only in case, or not at all, are one to Spark, so columns are read by place.
    places = [f"_column{k}" for k in range(len(header))]
    rows = reader.option("header", "true").schema(", ".join(f"{c} string" for c in places)).csv(path)
    types = {"transaction_id": "bigint", "item_id": "bigint", LABEL: "int"} | dict.fromkeys(FEATURES, "double")
    known = [c for c in (*KEY, LABEL, *FEATURES) if c in header]
    columns = []
    for name in known:
        text = F.col(places[header.index(name)])
        value = F.when(F.trim(text) != "", text.cast(types[name])) if name in types else text
        columns.append((nan_to_null(value) if types.get(name) == "double" else value).alias(name))
    used = {header.index(name) for name in known}
    taken = {name.lower() for name in (*known, *SCORE_COLUMNS)}
    for k, name in enumerate(header):
        if k not in used:
            while name.lower() in taken:
                name += "_in_file"
            taken.add(name.lower())
            columns.append(F.col(places[k]).alias(name))
    return rows.select(*columns)


def stored_columns(spark: SparkSession, location: str, name: str) -> list[str]:
    """The column names that a Parquet table really has; reads no rows."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet").columns


def _nan_as_null(df: DataFrame) -> DataFrame:
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() == "double"}
    if not doubles:
        return df
    return df.select(
        *[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in df.columns]
    )


def read_tables(
    spark: SparkSession,
    location: str,
    names: tuple[str, ...] = ("transactions", "customers", "model_data"),
    source_type: str = "parquet",
    options: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Read several tables; every one is checked before any job starts."""
    check_source_type(source_type)
    return {n: read_table(spark, location, n, source_type, options) for n in names}

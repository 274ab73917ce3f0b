"""Raw extracts: reading the Parquet files and loading them into raw tables.

Loading normalises every column to one of six warehouse kinds: 64-bit
integers, doubles, text, booleans, dates and timestamps.  Binary ids become
lower-case hex text under the same name and position, and the assessment term
is read leniently as a whole number.  Any other column type stops the load
before anything is written.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.errors import AnalysisException

from boletim.functions import hex_id, lenient_int
from boletim.sources.warehouse import Warehouse

# The five raw school extracts, in load order.
RAW_TABLES = ("aluno", "escola", "turma", "frequencia", "avaliacao")

# Columns read leniently as whole numbers on load: table -> column.
LENIENT_INT_COLUMNS = {"avaliacao": "bimestre"}


class MissingInputError(FileNotFoundError):
    """Raised before any write when input files are missing; names all of them."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing input tables: " + ", ".join(missing))


class UnsupportedTypeError(TypeError):
    """Raised before any write when a column has no warehouse kind."""


def table_path(data_dir: str, name: str, suffix: str = ".parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}{suffix}"


def read_raw(spark: SparkSession, data_dir: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """One raw extract with the schema stored in its file."""
    return spark.read.parquet(table_path(data_dir, name, suffix))


def read_raw_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = RAW_TABLES, suffix: str = ".parquet"
) -> dict[str, DataFrame]:
    """All requested extracts; fails naming every missing one at once."""
    return find_extracts(spark, data_dir, names, [suffix])


def find_extracts(spark: SparkSession, data_dir: str, names: Iterable[str] = RAW_TABLES, suffixes: Iterable[str] = (".parquet", "")) -> dict[str, DataFrame]:
    """All requested extracts, each a file or a folder whose name may lack the ending.

    Of two that are there, the one with the first suffix counts.  Only Spark's
    reader looks for them, so they can be wherever it reads from.
    """
    frames: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names:
        for suffix in suffixes:
            try:
                frames[name] = read_raw(spark, data_dir, name, suffix)
                break
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
        else:
            missing.append(name)
    if missing:
        raise MissingInputError(missing)
    return frames


def _is_integral(t: DataType) -> bool:
    # Unsigned 64-bit integers arrive as decimal(20,0): they are hashed ids, so
    # they load as integers, never through a double.
    return isinstance(t, (ByteType, ShortType, IntegerType, LongType)) or (
        isinstance(t, DecimalType) and t.scale == 0 and t.precision == 20
    )


def load_type(field: StructField, lenient_int_column: bool = False) -> str:
    """Warehouse kind a raw column loads as, or 'unsupported'."""
    t = field.dataType
    if lenient_int_column or _is_integral(t):
        return "bigint"
    if isinstance(t, (FloatType, DoubleType, DecimalType)):
        return "double"
    if isinstance(t, (StringType, BinaryType)):
        return "text"
    if isinstance(t, BooleanType):
        return "boolean"
    if isinstance(t, DateType):
        return "date"
    if isinstance(t, (TimestampType, TimestampNTZType)):
        return "timestamp"
    return "unsupported"


def widen_types(df: DataFrame, lenient_int_columns: Iterable[str] = ()) -> DataFrame:
    """One schema-driven select mapping every column to its warehouse kind."""
    lenient = set(lenient_int_columns)
    exprs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        kind = load_type(field, field.name in lenient)
        if kind == "unsupported":
            raise UnsupportedTypeError(f"column {field.name} has unsupported type {field.dataType.simpleString()}")
        if field.name in lenient:
            expr = lenient_int(c, "bigint")
        elif isinstance(field.dataType, BinaryType):
            expr = hex_id(c)
        elif kind == "bigint":
            expr = c.cast("bigint")
        elif kind == "double":
            expr = c.cast("double")
        else:
            expr = c
        exprs.append(expr.alias(field.name))
    return df.select(*exprs)


def raw_schema_report(spark: SparkSession, data_dir: str, names: Iterable[str] = RAW_TABLES) -> DataFrame:
    """Per raw table and column: its 1-based position and the kind it loads as.

    Depends only on the file schemas, so it runs before a load writes anything.
    """
    rows = []
    for name, df in read_raw_tables(spark, data_dir, names).items():
        lenient = LENIENT_INT_COLUMNS.get(name)
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append((name, field.name, pos, load_type(field, field.name == lenient)))
    return spark.createDataFrame(rows, "tabela string, coluna string, posicao int, tipo string")


def ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    names: Iterable[str] = RAW_TABLES,
    namespace: str = "raw",
    lenient_int_columns: Mapping[str, str] = LENIENT_INT_COLUMNS,
) -> DataFrame:
    """Load each extract in full into ``namespace``, replacing the previous table.

    Every input and every schema is checked before the first write, so a missing
    file or an unsupported column leaves the raw namespace untouched.  Returns one
    row per table with its row count (tabela, linhas), read back from the tables.
    """
    frames = read_raw_tables(spark, data_dir, names)
    widened = {
        name: widen_types(df, [lenient_int_columns[name]] if name in lenient_int_columns else [])
        for name, df in frames.items()
    }
    counts = None
    for name, df in widened.items():
        written = warehouse.replace_table(df, namespace, name)
        one = written.groupBy().agg(F.count(F.lit(1)).alias("linhas")).select(
            F.lit(name).alias("tabela"), F.col("linhas")
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts

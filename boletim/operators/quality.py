"""Data-quality checks: each returns its violations, and a report grades them.

Kinds and what one violation is:

* ``not_null``: a row with a NULL in the column;
* ``unique``: a distinct non-NULL value held by two or more rows;
* ``unique_combination``: a distinct combination of the columns held by two or
  more rows, NULLs grouping together;
* ``accepted_values``: a distinct non-NULL value outside the list;
* ``accepted_range``: a row outside the inclusive bounds (NULL passes);
* ``expression``: a row where the SQL expression is false (NULL passes);
* ``relationship``: a row whose non-NULL key is absent from the parent column.

A check with thresholds passes up to ``warn_after`` violations, warns up to
``error_after`` and errors above; a check without thresholds errors on any
violation.  The report never raises: the caller decides what a failure means.

Row-level, accepted-values and relationship checks of one relation are
evaluated together in a single aggregation, so the relation is scanned once
for all of them; unique and unique-combination checks each need their own
grouping.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.session import lookup

ROW_LEVEL = ("not_null", "accepted_range", "expression")


@dataclass(frozen=True)
class Check:
    kind: str
    columns: tuple[str, ...]
    values: tuple = ()
    lo: float | None = None
    hi: float | None = None
    expression: str | None = None
    parent: str | None = None
    parent_column: str | None = None
    warn_after: int | None = None
    error_after: int | None = None
    name: str | None = field(default=None, compare=False)

    @property
    def label(self) -> str:
        return ",".join(self.columns)

    @property
    def column(self) -> str:
        return self.columns[0]

    def failing_row(self) -> Column:
        """For row-level kinds: true exactly on violating rows (never NULL)."""
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "accepted_range":
            inside = F.lit(True)
            if self.lo is not None:
                inside = inside & (c >= F.lit(self.lo))
            if self.hi is not None:
                inside = inside & (c <= F.lit(self.hi))
            return F.coalesce(~inside, F.lit(False))
        if self.kind == "expression":
            return F.coalesce(~F.expr(self.expression), F.lit(False))
        raise ValueError(f"{self.kind} is not a row-level check")

    def passing_row(self) -> Column:
        return ~self.failing_row()

    def violations(self, df: DataFrame, parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
        """The violating rows, values or combinations of this check."""
        if self.kind in ROW_LEVEL:
            return df.where(self.failing_row())
        if self.kind == "unique":
            return (
                df.where(F.col(self.column).isNotNull())
                .groupBy(self.column)
                .agg(F.count(F.lit(1)).alias("ocorrencias"))
                .where(F.col("ocorrencias") > 1)
            )
        if self.kind == "unique_combination":
            return (
                split_repeated(df, self.columns)[1]
                .groupBy(*self.columns)
                .agg(F.count(F.lit(1)).alias("ocorrencias"))
                .where(F.col("ocorrencias") > 1)
            )
        if self.kind == "accepted_values":
            c = F.col(self.column)
            return (
                df.where(c.isNotNull() & ~c.isin(list(self.values)))
                .groupBy(self.column)
                .agg(F.count(F.lit(1)).alias("linhas"))
            )
        if self.kind == "relationship":
            return orphans(df, self.column, parents[self.parent], self.parent_column or self.column)
        raise ValueError(f"unknown check kind {self.kind}")

    def grade(self, violations: Column) -> Column:
        if self.warn_after is None:
            return F.when(violations > 0, "error").otherwise("pass")
        return (
            F.when(violations > F.lit(self.error_after), "error")
            .when(violations > F.lit(self.warn_after), "warn")
            .otherwise("pass")
        )


#: Tasks over which the child rows of one parent are spread.
SALTS = 8


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key is absent from the parent's non-NULL keys.

    The parent side is reduced to its distinct keys first, so the anti join
    shuffles one row per key rather than every parent row.
    """
    keys = parent.where(F.col(parent_column).isNotNull()).select(F.col(parent_column).alias("__parent_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def keys_without_parent(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    """The distinct non-NULL keys of ``child`` that ``parent`` lacks, as column ``name``.

    Spark may move an anti join below the distinct, and then shuffle every
    child row for it.  An outer join stays above, where each key is one row.
    """
    used = child.where(F.col(column).isNotNull()).select(F.col(column).alias(name)).distinct()
    known = parent.where(F.col(parent_column).isNotNull()).select(F.col(parent_column).alias("__parent_key")).distinct()
    return used.join(known, F.col(name) == F.col("__parent_key"), "left").where(F.col("__parent_key").isNull()).select(name)


def orphan_flag(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    """``child`` with a boolean column ``name``: true when its non-NULL key has no parent.

    The keys without a parent are found first, among the distinct keys of both
    sides.  As a rule they are few and go to every executor, so the child rows
    stay where they are.  Otherwise the rows are joined to the parent's keys.
    One parent may own a large part of them, so they are dealt over ``SALTS``
    tasks by a hash of the row, and every parent key goes to each.
    """
    key, hit, salt = f"__key_{name}", f"__hit_{name}", f"__salt_{name}"
    missing = lookup(keys_without_parent(child, column, parent, parent_column, key))
    if missing is not None:
        return child.join(missing, F.col(column) == F.col(key), "left").withColumn(name, F.col(key).isNotNull()).drop(key)
    distinct = parent.where(F.col(parent_column).isNotNull()).select(F.col(parent_column).alias(key)).distinct()
    keys = distinct.select(key, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias(salt), F.lit(True).alias(hit))
    dealt = F.pmod(F.xxhash64(*child.columns), F.lit(SALTS))
    joined = child.join(keys, (F.col(column) == F.col(key)) & (dealt == F.col(salt)), "left")
    return joined.withColumn(name, F.col(column).isNotNull() & F.col(hit).isNull()).drop(key, hit, salt)


def repeated_hashes(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Each hash of the values in ``columns`` that two or more rows share, once, as column ``name``.

    Nearly all hashes differ, so a table of counts would hold them all, twice
    over.  Sorted, they pass one by one, and the second of each is kept.
    """
    hashes = df.select(F.xxhash64(*[F.col(f"`{c}`") for c in columns]).alias(name)).repartition(name)
    place = F.row_number().over(Window.partitionBy(name).orderBy(name))
    return hashes.withColumn("__place", place).where("__place = 2").select(name)


def split_repeated(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame | None, DataFrame]:
    """Rows whose values in ``columns`` surely occur once, and all other rows.

    Only hashes of the values are shuffled.  Those that occur more than once go
    to every executor and split the rows where they are.  Different values may
    share a hash, so the second part has to be compared by the values.  If too
    many values are repeated, the first part is None and the second is ``df``.
    """
    mark = "__mark"
    marked = df.withColumn(mark, F.xxhash64(*[F.col(f"`{c}`") for c in columns]))
    shared = lookup(repeated_hashes(df, columns, mark))
    if shared is None:
        return None, df
    return marked.join(shared, mark, "left_anti").drop(mark), marked.join(shared, mark, "left_semi").drop(mark)


def repeatable_flag(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """``df`` with a boolean column ``name``: false on rows whose values in ``columns`` surely occur once."""
    key = f"__key_{name}"
    shared = lookup(repeated_hashes(df, columns, key))
    if shared is None:
        return df.withColumn(name, F.lit(True))
    return df.join(shared, F.xxhash64(*columns) == F.col(key), "left").withColumn(name, F.col(key).isNotNull()).drop(key)


def repeated_flag(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """``df`` with a boolean column ``name``: true on every row whose values in ``columns`` occur in two or more rows.

    NULLs count as equal.  Only repeated combinations are joined back, one row each.
    """
    once, rest = split_repeated(df, columns) if len(columns) > 1 else (None, df)
    keys = {c: f"__{name}_{i}" for i, c in enumerate(columns)}
    repeated = rest.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    repeated = repeated.select(*[F.col(c).alias(key) for c, key in keys.items()], F.lit(True).alias(f"__{name}"))
    same = [F.col(c).eqNullSafe(F.col(key)) for c, key in keys.items()]
    flagged = rest.join(repeated, same, "left").withColumn(name, F.col(f"__{name}").isNotNull()).drop(f"__{name}", *keys.values())
    return flagged if once is None else once.withColumn(name, F.lit(False)).unionByName(flagged)


def failing_rows(df: DataFrame, checks: Sequence[Check], parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Every row of ``df`` once for each check it fails, with ``verificacao`` and ``coluna`` (NULL for a combination).

    All copies of a repeated value or combination fail, and all rows with a
    value outside the accepted ones.
    """
    flagged, failed = df, []
    for i, c in enumerate(checks):
        name = f"__falha_{i}"
        if c.kind in ROW_LEVEL:
            fails = c.failing_row()
        elif c.kind == "accepted_values":
            fails = ~F.col(c.column).isin(list(c.values))
        elif c.kind == "relationship":
            flagged = orphan_flag(flagged, c.column, parents[c.parent], c.parent_column or c.column, name)
            fails = F.col(name)
        else:
            flagged = repeated_flag(flagged, c.columns, name)
            fails = F.col(name) & (F.col(c.column).isNotNull() if c.kind == "unique" else F.lit(True))
        column = F.lit(None if c.kind == "unique_combination" else c.column).cast("string")
        failed.append(F.when(fails, F.struct(F.lit(c.kind).alias("verificacao"), column.alias("coluna"))))
    return flagged.select(*df.columns, F.inline(F.array_compact(F.array(*failed))))


def check_report(
    df: DataFrame, checks: Sequence[Check], parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """One row per check, in the given order: verificacao, colunas, violacoes, estado.

    Row-level, accepted-values and relationship checks share one pass: parent
    keys are attached as orphan flags (distinct keys only, broadcast when Spark
    finds them small enough), then a single aggregation counts every check.
    Unique and unique-combination checks each need their own grouping.
    """
    flagged = df
    counters = {}
    for i, c in enumerate(checks):
        if c.kind in ROW_LEVEL:
            counters[i] = F.count_if(c.failing_row())
        elif c.kind == "accepted_values":
            col = F.col(c.column)
            counters[i] = F.count_distinct(F.when(col.isNotNull() & ~col.isin(list(c.values)), col))
        elif c.kind == "relationship":
            name = f"__orphan_{i}"
            flagged = orphan_flag(flagged, c.column, parents[c.parent], c.parent_column or c.column, name)
            counters[i] = F.count_if(F.col(name))
    parts: list[DataFrame] = []
    if counters:
        counts = flagged.agg(*[expr.alias(f"__v{i}") for i, expr in counters.items()])
        rows = F.array(
            *[
                F.struct(
                    F.lit(i).alias("ordem"),
                    F.lit(checks[i].kind).alias("verificacao"),
                    F.lit(checks[i].label).alias("colunas"),
                    F.col(f"__v{i}").cast("bigint").alias("violacoes"),
                    checks[i].grade(F.col(f"__v{i}")).alias("estado"),
                )
                for i in counters
            ]
        )
        parts.append(counts.select(F.inline(rows)))
    for i, c in enumerate(checks):
        if i in counters:
            continue
        n = c.violations(df, parents).agg(F.count(F.lit(1)).alias("violacoes"))
        parts.append(
            n.select(
                F.lit(i).alias("ordem"),
                F.lit(c.kind).alias("verificacao"),
                F.lit(c.label).alias("colunas"),
                F.col("violacoes").cast("bigint"),
                c.grade(F.col("violacoes")).alias("estado"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("ordem").select("verificacao", "colunas", "violacoes", "estado")

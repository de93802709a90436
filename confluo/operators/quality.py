"""Data-quality operators: profiles, repeats, constraint checks, contracts and schema drift."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_BLANK = r"^[ \t\n\r]*\z"


def _short(text: Column) -> Column:
    """The text itself, or its digest where that is shorter; equal only for equal texts."""
    return F.when(F.length(text) > 64, F.concat(F.lit("sha256:"), F.sha2(text, 256))).otherwise(text)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, blank strings and exact distinct non-NULL values.

    The table is unpivoted to ``(column_name, value)`` and counted per
    distinct pair first, so repeated values collapse map-side and a value
    that fills a large share of a column is never shipped row by row.
    Values are compared as text, which is exact for every scalar type.
    """
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _short(F.col(c).cast("string")).alias("value"))
        for c in df.columns
    ])).alias("p")
    per_value = (df.select(pairs).select("p.column_name", "p.value")
                 .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n")))
    # a row without a count for each column, so that empty tables are profiled too
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    per_value = per_value.unionByName(names.select("column_name", F.lit(None).cast("string").alias("value"),
                                                   F.lit(0).cast("long").alias("_n")))
    is_string = F.col("column_name").isin(string_cols) if string_cols else F.lit(False)
    blank = F.col("value").isNotNull() & F.col("value").rlike(_BLANK)
    return (per_value.groupBy("column_name")
            .agg(F.sum("_n").alias("rows"),
                 F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("nulls"),
                 F.coalesce(F.sum(F.when(blank, F.col("_n"))), F.lit(0)).alias("_blanks"),
                 F.count("value").alias("distinct_values"))
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("rows").cast("bigint").alias("rows"), F.col("nulls").cast("bigint").alias("nulls"),
                    F.when(is_string, F.col("_blanks")).cast("bigint").alias("blanks"),
                    F.col("distinct_values").cast("bigint").alias("distinct_values")))


def repeated_rows(df: DataFrame, table_name: str, batch_col: str = "load_date") -> DataFrame:
    """Batches that hold rows equal in every column: rows, distinct rows and repeats per batch."""
    # lengths keep neighbouring values apart; null has a mark of its own
    text = [F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("-"))
            for v in (F.col(c).cast("string") for c in df.columns)]
    digest = F.sha2(F.concat(*text), 256).alias("_row")
    per_row = df.select(batch_col, digest).groupBy(batch_col, "_row").agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(batch_col)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > F.col("distinct_rows"))
            .select(F.lit(table_name).alias("table_name"), F.col(batch_col).alias("load_date"),
                    F.col("rows").cast("bigint").alias("rows"),
                    F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
                    (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated")))


def _findings(violating: DataFrame, table: str, rule: str, column: str, key: str) -> DataFrame:
    return (violating.groupBy(F.col(key).cast("string").alias("row_key"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.lit(column).alias("column_name"), "row_key", "rows"))


def not_null_violations(df: DataFrame, table: str, column: str, key: str) -> DataFrame:
    return _findings(df.where(F.col(column).isNull()), table, "not_null", column, key)


def range_violations(df: DataFrame, table: str, column: str, key: str, *, minimum=None, maximum=None) -> DataFrame:
    cond = F.lit(False)
    if minimum is not None:
        cond = cond | (F.col(column) < minimum)
    if maximum is not None:
        cond = cond | (F.col(column) > maximum)
    return _findings(df.where(cond), table, "range", column, key)


def unique_violations(df: DataFrame, table: str, column: str, key: str) -> DataFrame:
    """Values (non-NULL, compared exactly) held by two or more distinct keys; rows counts landed rows."""
    held = (df.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("_keys"))
            .where(F.col("_keys") >= 2))
    return held.select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                       F.lit(column).alias("column_name"), F.col(column).cast("string").alias("row_key"),
                       F.col("rows").cast("bigint").alias("rows"))


def foreign_key_violations(df: DataFrame, table: str, column: str, key: str,
                           parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose non-NULL ``column`` matches no ``parent_key`` in ``parent``."""
    parents = parent.select(F.col(parent_key).alias(column)).distinct()
    dangling = df.where(F.col(column).isNotNull()).join(parents, column, "left_anti")
    return _findings(dangling, table, "foreign_key", column, key)


def count_violations(df: DataFrame, key: str, *, lengths: dict[str, int], required=(), unique=(),
                     batch_col: str = "load_date") -> DataFrame:
    """``rule, column_name, rows, violations`` of each constraint of one table, unbroken ones included.

    ``length`` and ``not_null`` look at single rows and are counted in one pass.  ``primary_key`` is broken by
    all rows that share an id within one batch, ``unique`` by all rows whose value another id has too.
    """
    rules = ([("length", c, F.length(c) > most) for c, most in lengths.items()]
             + [("not_null", c, F.col(c).isNull()) for c in required])
    counts = df.agg(F.count("*").alias("rows"), *(F.count_if(broken).alias(f"_{i}") for i, (_, _, broken) in enumerate(rules)))
    shared = df.groupBy(key, batch_col).agg(F.count("*").alias("_n")).where("_n > 1").agg(F.sum("_n").alias("_key"))
    counts = counts.join(shared)  # one row each
    for i, c in enumerate(unique):
        held = (df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias("_n"), F.min(key).alias("_a"), F.max(key).alias("_b"))
                .where("_a <> _b").agg(F.sum("_n").alias(f"_unique{i}")))
        counts = counts.join(held)
    found = [(rule, c, F.col(f"_{i}")) for i, (rule, c, _) in enumerate(rules)]
    found += [("primary_key", key, F.col("_key"))] + [("unique", c, F.col(f"_unique{i}")) for i, c in enumerate(unique)]
    each = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"),
                                        F.coalesce(n, F.lit(0)).cast("bigint").alias("violations")) for rule, c, n in found)))
    return counts.select("rows", each.alias("f")).select("f.rule", "f.column_name", "rows", "f.violations")


def count_wrong_values(loaded: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``_region``: rows of both tables, and values of ``loaded`` that differ from the known ones.

    NULL equals NULL; numbers with a fraction in binary are compared to six places.  A row that only one table has counts
    all its values but the NULLs.
    """
    def value(side: str, f) -> Column:
        c = F.col(f"{side}.{f.name}")
        return F.round(c, 6) if f.dataType.simpleString() == "double" else c

    rest = [f for f in loaded.schema.fields if f.name not in keys]
    left, right = (rows.select(F.struct(*loaded.columns).alias(side), *(F.col(k).alias(f"{side}_{k}") for k in keys))
                   for rows, side in ((loaded, "l"), (known, "k")))
    # plain columns, the last key first: it tells most rows apart, which makes sorting cheap
    same = reduce(Column.__and__, (F.col(f"l_{k}").eqNullSafe(F.col(f"k_{k}")) for k in reversed(keys)))
    wrong = sum(((~value("l", f).eqNullSafe(value("k", f))).cast("int") for f in rest), F.lit(0))
    return (left.join(right, same, "full_outer").groupBy(F.coalesce("l__region", "k__region").alias("_region")).agg(
        F.count("k").alias("source_rows"), F.count("l").alias("loaded_rows"), F.sum(wrong).cast("bigint").alias("wrong_values")))


@dataclass(frozen=True)
class ContractColumn:
    """A target column: name, Spark type and the default used only when the input lacks it."""

    name: str
    data_type: str
    default: object = None


def _fit(c, data_type: str):
    """Cast to ``data_type``: decimals round half up (doubles through their text form); misfits give NULL."""
    if data_type.startswith("decimal"):
        inner = data_type[data_type.index("(") + 1:data_type.index(")")]
        scale = int(inner.split(",")[1])
        exact = F.coalesce(c.try_cast("decimal(38,18)"), c.cast("string").try_cast("decimal(38,18)"))
        return F.round(exact, scale).try_cast(data_type)
    return c.try_cast(data_type)


def _fit_typed(df: DataFrame, col: ContractColumn):
    c = F.col(col.name)
    if col.data_type.startswith("decimal"):
        src = df.schema[col.name].dataType.simpleString()
        if src in ("double", "float"):
            c = c.cast("string")
    return _fit(c, col.data_type).alias(col.name)


def apply_contract(df: DataFrame, contract: list[ContractColumn]) -> DataFrame:
    """Cast ``df`` to the contract's types and column order.

    A column present in the input is only cast (NULLs stay NULL); a value
    that does not fit becomes NULL and its row is kept.  Only a column
    absent from the input gets the contract's default.
    """
    present = set(df.columns)
    cols = []
    for c in contract:
        if c.name in present:
            cols.append(_fit_typed(df, c))
        else:
            cols.append(F.lit(c.default).cast(c.data_type).alias(c.name))
    return df.select(*cols)


def schema_changes(before: StructType | None, after: StructType) -> list[tuple[str, str, str | None, str | None]]:
    """Columns added, removed or retyped from ``before`` to ``after``: (column, change, old type, new type)."""
    if before is None:
        return []
    old = {f.name: f.dataType.simpleString() for f in before.fields}
    new = {f.name: f.dataType.simpleString() for f in after.fields}
    out = []
    for name, t in new.items():
        if name not in old:
            out.append((name, "added", None, t))
        elif old[name] != t:
            out.append((name, "retyped", old[name], t))
    for name, t in old.items():
        if name not in new:
            out.append((name, "removed", t, None))
    return out


def conform_to_schema(df: DataFrame, target: StructType) -> DataFrame:
    """Read one snapshot under ``target``: missing columns NULL, retyped ones ``try_cast``."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target.fields
    ])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)

"""Reshaping: pivot, unpivot, column selection, empty-string cleanup, unions.

All are single-pass DataFrame operations: pivot is a set of conditional
aggregates (one shuffle, partial aggregation first), unpivot is
``DataFrame.unpivot`` (no shuffle), unions are ``unionByName`` after casting
every input to a common schema.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def slugify(text: str) -> str:
    """Identifier from a value: lower case, spaces and dashes to '_', other symbols dropped.

    A leading digit gets a '_' prefix.
    """
    s = re.sub(r"[ -]+", "_", text.lower())
    s = re.sub(r"[^a-z0-9_]+", "", s)
    if s and s[0].isdigit():
        s = "_" + s
    return s


def pivot(df: DataFrame, group_by, column: str, values, agg: str = "sum", cmp: str = "=",
          prefix: str = "", suffix: str = "", then_value=1, else_value=0,
          quote_identifiers: bool = True, distinct: bool = False) -> DataFrame:
    """One aggregate column per value: ``agg(case when column cmp value then a else b end)``.

    Missing cells get ``else_value`` (0 by default), unlike Spark's own pivot.
    Unquoted names are slugified. ``values`` is a list the caller supplies,
    for instance from ``column_values``.
    """
    ops = {"=": lambda c, v: c == v, "!=": lambda c, v: c != v, "<>": lambda c, v: c != v,
           ">": lambda c, v: c > v, "<": lambda c, v: c < v, ">=": lambda c, v: c >= v,
           "<=": lambda c, v: c <= v}
    if cmp not in ops:
        raise ValueError(f"unsupported comparison {cmp!r}")
    fn = getattr(F, agg)
    if distinct:
        once = {"count": F.count_distinct, "sum": F.sum_distinct, "min": F.min, "max": F.max}
        once["avg"] = once["mean"] = lambda e: F.sum_distinct(e) / F.count_distinct(e)
        if agg not in once:
            raise ValueError(f"{agg} of distinct values is not supported")
        fn = once[agg]
    lit = lambda v: v if isinstance(v, Column) else F.lit(v)
    aggs = []
    for v in values:
        name = f"{prefix}{v}{suffix}" if quote_identifiers else slugify(f"{prefix}{v}{suffix}")
        expr = F.when(ops[cmp](F.col(column), F.lit(v)), lit(then_value)).otherwise(
            lit(else_value) if else_value is not None else F.lit(None))
        aggs.append(fn(expr).alias(name))
    return df.groupBy(*group_by).agg(*aggs)


def unpivot(df: DataFrame, cast_to: str = "string", exclude=None, remove=None,
            field_name: str = "field_name", value_name: str = "value") -> DataFrame:
    """Wide to long; ``exclude`` names id columns to keep, ``remove`` ones to drop.

    Names match without case; labels keep the column's own case. NULLs stay.
    Booleans cast to text give 'true' and 'false'.
    """
    excl = {c.lower() for c in (exclude or [])}
    rem = {c.lower() for c in (remove or [])}
    ids = [c for c in df.columns if c.lower() in excl]
    values = [c for c in df.columns if c.lower() not in excl and c.lower() not in rem]
    cast = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in values])
    return cast.unpivot(ids, values, field_name, value_name)


def filtered_columns(df: DataFrame, except_=()) -> list[str]:
    """Columns of a frame, in order, less a case-insensitive exclusion list."""
    drop = {c.lower() for c in except_}
    return [c for c in df.columns if c.lower() not in drop]


def star(df: DataFrame, except_=(), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but the excluded ones, optionally renamed with a prefix/suffix."""
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in filtered_columns(df, except_)])


def nullcheck_table(df: DataFrame) -> DataFrame:
    """Empty strings to NULL in every string column; nothing trimmed."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        out.append(F.nullif(c, F.lit("")).alias(field.name) if isinstance(field.dataType, T.StringType) else c)
    return df.select(*out)


def union_relations(relations: dict, column_override: dict | None = None, include=(), exclude=(),
                    source_column_name: str = "_source_relation", where=None) -> DataFrame:
    """``union all`` over the superset of columns, NULL-filled, tagged with its source.

    ``relations`` maps a source name to its DataFrame, in union order. A
    column's type is the first one seen unless ``column_override`` names one;
    every input is cast to it before the union, so no implicit widening
    happens. ``include`` and ``exclude`` match without case and cannot be
    combined. ``where`` filters every input.
    """
    if include and exclude:
        raise ValueError("include and exclude cannot both be given")
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for df in relations.values():
        for field in df.schema.fields:
            key = field.name.lower()
            if (inc and key not in inc) or (exc and key in exc):
                continue
            if key not in types:
                order.append(field.name)
                types[key] = field.dataType
    if not order:
        raise ValueError("no columns left to union")
    parts = []
    for name, df in relations.items():
        have = {c.lower(): c for c in df.columns}
        cols = [F.lit(name).alias(source_column_name)]
        for col in order:
            key = col.lower()
            dtype = override.get(key, types[key])
            src = F.col(have[key]) if key in have else F.lit(None)
            cols.append(src.cast(dtype).alias(col))
        part = df.where(where) if where is not None else df
        parts.append(part.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _like(pattern: str) -> re.Pattern:
    rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern)
    return re.compile(f"^{rx}$", re.IGNORECASE | re.DOTALL)


def relations_by_pattern(spark: SparkSession, table_pattern: str, exclude: str = "",
                         database: str | None = None, schema_pattern: str | None = None) -> dict:
    """Catalog tables and views whose name matches a SQL LIKE pattern (case ignored).

    Returns name -> DataFrame in name order, for ``union_relations``. Without
    ``database`` these are the current database's and the temporary views. With
    ``schema_pattern`` all databases that match it are searched, and the names
    are ``database.table``. Tables are opened only after their names match.
    """
    wanted, unwanted = _like(table_pattern), _like(exclude) if exclude else None
    databases = [database]
    if schema_pattern is not None:
        databases = [d.name for d in spark.catalog.listDatabases() if _like(schema_pattern).match(d.name)]
    found = {}
    for name in databases:
        for table in spark.catalog.listTables(name):
            if wanted.match(table.name) and not (unwanted and unwanted.match(table.name)) and not (name and table.isTemporary):
                found[f"{name}.{table.name}" if schema_pattern is not None else table.name] = f"`{name}`.`{table.name}`" if name else table.name
    return {label: spark.table(found[label]) for label in sorted(found)}


def union_by_schema_pattern(spark: SparkSession, schema_pattern: str, table_pattern: str, columns: T.StructType, exclude: str = "") -> DataFrame:
    """All catalog tables whose schema and name match LIKE patterns as one relation.

    ``_source_schema`` and ``_source_relation`` tell, in lower case, where a row
    comes from. ``columns`` are the result's columns; a table without one of them
    has NULL there. Without a matching table there are no rows.
    """
    found = relations_by_pattern(spark, table_pattern, exclude, schema_pattern=schema_pattern)
    together = union_relations({"": spark.createDataFrame([], columns), **found}, source_column_name="_source", include=columns.names)
    source = F.lower(F.col("_source"))
    return together.select(F.substring_index(source, ".", 1).alias("_source_schema"), F.substring_index(source, ".", -1).alias("_source_relation"), *columns.names)


def relations_by_prefix(spark: SparkSession, prefix: str, exclude: str = "", database: str | None = None) -> dict:
    """Catalog tables and views whose name starts with a prefix (case ignored)."""
    found = relations_by_pattern(spark, prefix.replace("%", "_") + "%", exclude, database)
    return {n: df for n, df in found.items() if n.lower().startswith(prefix.lower())}

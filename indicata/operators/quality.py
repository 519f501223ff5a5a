"""Data-quality checks.

Each check takes tables and returns a DataFrame of violations: an empty result
means the check passes; the number of violation rows is the failure count.
Checks that compare row counts return all groups instead; ``FAILURES`` says how
their failures add up.

Checks that group (unique, counts per group) aggregate partially before they
shuffle, so a hot key costs one row per task, not one row per occurrence.
Referential checks are anti-joins; Spark broadcasts the parent side only when
its runtime size is under the broadcast threshold (adaptive execution).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.functions.columns import utc_timestamp
from indicata.operators.ranking import with_beside


#: How many failures the rows of a check stand for, where it is not one each.
FAILURES = {
    "equal_rowcount": "sum(diff_count)",
    "fewer_rows_than": "sum(row_count_delta)",
    "equality": "count(*) + abs(count_if(which_diff = 'a_minus_b') - count_if(which_diff = 'b_minus_a'))",
}


def _cond(c) -> Column:
    return F.expr(c) if isinstance(c, str) else c


# ------------------------------------------------------------ row checks

def not_null(model: DataFrame, column_name: str) -> DataFrame:
    """Rows whose column is NULL."""
    return model.where(F.col(column_name).isNull())


def expression_is_true(model: DataFrame, expression, column_name: str | None = None) -> DataFrame:
    """Rows where the predicate is false; a NULL predicate passes.

    With ``column_name`` the predicate is ``<column> <expression>``.
    """
    if column_name is not None and isinstance(expression, str):
        expression = f"{column_name} {expression}"
    return model.where(~_cond(expression))


def accepted_range(model: DataFrame, column_name: str, min_value=None, max_value=None,
                   inclusive: bool = True) -> DataFrame:
    """Rows outside the optional bounds; NULL passes."""
    c = F.col(column_name)
    ok = F.lit(True)
    if min_value is not None:
        lo = _cond(min_value) if isinstance(min_value, str) else F.lit(min_value)
        ok = ok & ((c >= lo) if inclusive else (c > lo))
    if max_value is not None:
        hi = _cond(max_value) if isinstance(max_value, str) else F.lit(max_value)
        ok = ok & ((c <= hi) if inclusive else (c < hi))
    return model.where(~ok)


def not_empty_string(model: DataFrame, column_name: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose text is '' (after trimming spaces, U+0020 only); NULL passes."""
    c = F.col(column_name)
    if trim_whitespace:
        c = F.btrim(c, F.lit(" "))
    return model.where(c == F.lit(""))


# ------------------------------------------------------------ value-set checks

def accepted_values(model: DataFrame, column_name: str, values) -> DataFrame:
    """Distinct non-NULL values outside the list, with their row counts."""
    c = F.col(column_name)
    return (model.where(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(c.alias("value_field")).agg(F.count(F.lit(1)).alias("n_records")))


def not_accepted_values(model: DataFrame, column_name: str, values) -> DataFrame:
    """Distinct values found in a deny list."""
    c = F.col(column_name)
    return model.where(c.isin(list(values))).select(c.alias("value_field")).distinct()


def unique(model: DataFrame, column_name: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    c = F.col(column_name)
    return (model.where(c.isNotNull()).groupBy(c.alias(column_name))
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def unique_combination_of_columns(model: DataFrame, combination_of_columns) -> DataFrame:
    """Key tuples occurring more than once; NULLs group together."""
    cols = list(combination_of_columns)
    return (model.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


# ------------------------------------------------------------ referential checks

def relationships(model: DataFrame, column_name: str, to: DataFrame, field: str) -> DataFrame:
    """Non-NULL child keys with no parent, one row per child row."""
    child = model.where(F.col(column_name).isNotNull()).select(F.col(column_name).alias("from_field"))
    parent = to.where(F.col(field).isNotNull()).select(F.col(field).alias("to_field"))
    return child.join(parent, F.col("from_field") == F.col("to_field"), "left_anti")


def relationships_where(model: DataFrame, column_name: str, to: DataFrame, field: str,
                        from_condition="1=1", to_condition="1=1", keep=None) -> DataFrame:
    """``relationships`` with a filter on each side; one row per orphan row."""
    child = model.where(_cond(from_condition)).where(F.col(column_name).isNotNull())
    parent = (to.where(_cond(to_condition)).where(F.col(field).isNotNull())
              .select(F.col(field).alias("_parent_key")))
    orphans = child.join(parent, F.col(column_name) == F.col("_parent_key"), "left_anti")
    return orphans.select(*(keep or [column_name]))


# ------------------------------------------------------------ grouped checks

def at_least_one(model: DataFrame, column_name: str, group_by_columns=()) -> DataFrame:
    """Groups with no non-NULL value (an empty table fails when ungrouped)."""
    groups = list(group_by_columns)
    if not groups:
        probe = model.select(column_name).where(F.col(column_name).isNotNull()).limit(1)
        return probe.agg(F.count(F.lit(1)).alias("filler_column")).where(F.col("filler_column") == 0)
    return (model.groupBy(*groups).agg(F.count(column_name).alias("filler_column"))
            .where(F.col("filler_column") == 0))


def not_constant(model: DataFrame, column_name: str, group_by_columns=()) -> DataFrame:
    """Groups with exactly one distinct non-NULL value; all NULL passes."""
    groups = list(group_by_columns)
    agg = F.count_distinct(F.col(column_name)).alias("filler_column")
    grouped = model.groupBy(*groups).agg(agg) if groups else model.agg(agg)
    return grouped.where(F.col("filler_column") == 1)


def not_null_proportion(model: DataFrame, column_name: str, at_least: float, at_most: float = 1.0,
                        group_by_columns=()) -> DataFrame:
    """Groups whose non-NULL share lies outside [at_least, at_most]."""
    groups = list(group_by_columns)
    share = F.try_divide(F.count(column_name).cast("double"), F.count(F.lit(1))).alias("not_null_proportion")
    grouped = model.groupBy(*groups).agg(share) if groups else model.agg(share)
    p = F.col("not_null_proportion")
    return grouped.where((p < at_least) | (p > at_most))


def recency(model: DataFrame, field: str, datepart: str, interval: int, as_of=None,
            ignore_time_component: bool = False, group_by_columns=()) -> DataFrame:
    """Groups whose newest value is before ``as_of`` minus the interval.

    ``as_of`` (ISO text or Column) defaults to the current time; pass it for
    repeatable results. Empty or all-NULL input passes.
    """
    groups = list(group_by_columns)
    now = utc_timestamp(as_of) if isinstance(as_of, str) else (as_of if as_of is not None else F.current_timestamp())
    threshold = F.timestamp_add(datepart, F.lit(-interval), now)
    most_recent = F.max(field)
    if ignore_time_component:
        threshold = F.to_date(threshold)
        most_recent = F.max(F.to_date(field))
    grouped = (model.groupBy(*groups).agg(most_recent.alias("most_recent")) if groups
               else model.agg(most_recent.alias("most_recent")))
    return (grouped.withColumn("threshold", threshold)
            .where(F.col("most_recent") < F.col("threshold")))


# ------------------------------------------------------------ two-table checks

def _differences(a: DataFrame, b: DataFrame, cols) -> DataFrame:
    """Distinct rows found on one side only, tagged ``which_diff`` (NULL equals NULL, NaN equals NaN).

    One grouping over both sides instead of two set differences or joins.
    """
    both = a.select(*cols, F.lit("a_minus_b").alias("which_diff")).unionByName(b.select(*cols, F.lit("b_minus_a").alias("which_diff")))
    sides = both.groupBy(*cols).agg(F.min("which_diff").alias("which_diff"), F.max("which_diff").alias("_other"))
    return sides.where("which_diff = _other").drop("_other")


def cardinality_equality(model: DataFrame, column_name: str, to: DataFrame, field: str) -> DataFrame:
    """(value, num_rows) pairs found on one side only, compared as sets."""
    a = model.groupBy(F.col(column_name).alias(column_name)).agg(F.count(F.lit(1)).alias("num_rows"))
    b = to.groupBy(F.col(field).alias(column_name)).agg(F.count(F.lit(1)).alias("num_rows"))
    return _differences(a, b, [column_name, "num_rows"]).drop("which_diff")


def _counts(df: DataFrame, group_by, name: str, suffix: str) -> DataFrame:
    groups = list(group_by)
    if groups:
        out = df.groupBy(*groups).agg(F.count(F.lit(1)).alias(name))
        return out.select(*[F.col(g).alias(f"{g}_{suffix}") for g in groups], name)
    return df.agg(F.count(F.lit(1)).alias(name))


def equal_rowcount(model: DataFrame, compare_model: DataFrame, group_by_columns=()) -> DataFrame:
    """All groups with ``count_a, count_b, diff_count``; failures sum ``diff_count``.

    A group present on one side only gets NULL counts and a NULL difference,
    which counts as 0: such a group passes.
    """
    groups = list(group_by_columns)
    a = _counts(model, groups, "count_a", "a")
    b = _counts(compare_model, groups, "count_b", "b")
    if groups:
        cond = reduce(lambda x, y: x & y, [F.col(f"{g}_a") == F.col(f"{g}_b") for g in groups])
        joined = a.join(b, cond, "full")
        key_cols = [F.col(f"{g}_{s}") for g in groups for s in ("a", "b")]
    else:
        joined = a.join(b, how="full")
        key_cols = []
    return joined.select(*key_cols, "count_a", "count_b",
                         F.abs(F.col("count_a") - F.col("count_b")).alias("diff_count"))


def fewer_rows_than(model: DataFrame, compare_model: DataFrame, group_by_columns=()) -> DataFrame:
    """All groups with ``row_count_delta``: excess when ours is larger, 1 when equal."""
    groups = list(group_by_columns)
    a = _counts(model, groups, "count_our_model", "a")
    b = _counts(compare_model, groups, "count_comparison_model", "b")
    if groups:
        cond = reduce(lambda x, y: x & y, [F.col(f"{g}_a") == F.col(f"{g}_b") for g in groups])
        joined = a.join(b, cond, "full")
        key_cols = [F.col(f"{g}_{s}") for g in groups for s in ("a", "b")]
    else:
        joined = a.join(b, how="full")
        key_cols = []
    ours, theirs = F.coalesce(F.col("count_our_model"), F.lit(0)), F.coalesce(F.col("count_comparison_model"), F.lit(0))
    both = F.col("count_our_model").isNotNull() & F.col("count_comparison_model").isNotNull()
    delta = (F.when(~both, F.lit(0))
             .when(ours > theirs, ours - theirs)
             .when(ours == theirs, F.lit(1))
             .otherwise(F.lit(0))).cast("long")
    return joined.select(*key_cols, "count_our_model", "count_comparison_model", delta.alias("row_count_delta"))


def equality(model: DataFrame, compare_model: DataFrame, compare_columns=None, exclude_columns=None,
             precision: int | None = None) -> DataFrame:
    """Two-way set difference tagged ``which_diff`` ('a_minus_b' or 'b_minus_a').

    Doubles are rounded half away from zero to ``precision`` decimals when it
    is given and not 0. Duplicates are ignored (set semantics).
    """
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    cols = list(compare_columns) if compare_columns else [
        c for c in model.columns if c.lower() not in {e.lower() for e in (exclude_columns or [])}]
    if not compare_columns and set(c.lower() for c in model.columns) != set(c.lower() for c in compare_model.columns):
        raise ValueError("the tables have different columns; name compare_columns")

    def project(df: DataFrame) -> DataFrame:
        exprs = []
        types = dict(df.dtypes)
        for c in cols:
            e = F.col(c)
            if precision and types.get(c) in ("double", "float"):
                e = F.round(e, precision)
            exprs.append(e.alias(c))
        return df.select(*exprs)

    return _differences(project(model), project(compare_model), cols)


# ------------------------------------------------------------ ordered checks

def sequential_values(model: DataFrame, column_name: str, interval=1, datepart: str | None = None,
                      group_by_columns=(), keep=()) -> DataFrame:
    """Rows whose value is not the previous row's plus the step.

    Rows are ordered by the column within each group; the first row passes and
    a repeated value fails. Without a group the whole table is one ordered
    sequence, which is checked slice by slice in many tasks.
    """
    groups = list(group_by_columns)
    rows = model.select(*dict.fromkeys([*groups, *keep, column_name]))
    ordered = with_beside(rows, [column_name], column_name, groups)
    c = F.col(column_name)
    if datepart:
        expected = F.timestamp_add(datepart, F.lit(interval), F.col("_previous"))
    else:
        expected = F.col("_previous") + F.lit(interval)
    ordered = ordered.select(*rows.columns, F.col(f"_beside.{column_name}").alias("_previous"))
    return ordered.where(F.col("_previous").isNotNull() & ~(c == expected))


def mutually_exclusive_ranges(model: DataFrame, lower_bound_column: str, upper_bound_column: str,
                              partition_by=None, gaps: str = "allowed",
                              zero_length_range_allowed: bool = False) -> DataFrame:
    """Ranges that are inverted, overlap the next one, or break the gap rule.

    ``gaps`` is 'not_allowed', 'allowed' or 'required' (upper bound equal to,
    at most, or below the next lower bound). A NULL bound fails; the last range
    of a partition is exempt from the gap rule.
    """
    if gaps not in ("not_allowed", "allowed", "required"):
        raise ValueError("gaps must be 'not_allowed', 'allowed' or 'required'")
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    part_expr = F.col(parts[0]) if len(parts) == 1 else (F.struct(*parts) if parts else F.lit(None))
    lower, upper = F.col(lower_bound_column), F.col(upper_bound_column)
    base = model.select(part_expr.alias("partition_by_col"), lower.alias("lower_bound"), upper.alias("upper_bound"))
    base = with_beside(base, ["lower_bound", "upper_bound"], "lower_bound", ["partition_by_col"] if parts else [], ahead=True)
    base = base.select("partition_by_col", "lower_bound", "upper_bound", F.col("_beside.lower_bound").alias("next_lower_bound"),
                       F.col("_beside").isNull().alias("is_last_record"))
    lb, ub, nlb = F.col("lower_bound"), F.col("upper_bound"), F.col("next_lower_bound")
    width_ok = (lb <= ub) if zero_length_range_allowed else (lb < ub)
    gap_ok = {"not_allowed": ub == nlb, "allowed": ub <= nlb, "required": ub < nlb}[gaps]
    name = {True: "lower_bound_less_than_or_equal_to_upper_bound",
            False: "lower_bound_less_than_upper_bound"}[zero_length_range_allowed]
    gap_name = {"not_allowed": "upper_bound_equal_to_next_lower_bound",
                "allowed": "upper_bound_less_than_or_equal_to_next_lower_bound",
                "required": "upper_bound_less_than_next_lower_bound"}[gaps]
    checked = base.select("*", F.coalesce(width_ok, F.lit(False)).alias(name),
                          F.when(F.col("is_last_record"), F.lit(True))
                          .otherwise(F.coalesce(gap_ok, F.lit(False))).alias(gap_name))
    return checked.where(~F.col(name) | ~F.col(gap_name))

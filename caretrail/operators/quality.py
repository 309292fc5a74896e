"""Declarative data-quality checks. A check returns its violating rows; it passes when there are none.

``run_checks`` evaluates a list of checks and reports one outcome row per check. The checks of
one model are answered by a single aggregation over that model, so each model is scanned once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: Column | str, keep: list[str] | None = None) -> DataFrame:
    """Rows where ``column`` is NULL (an empty string passes); ``keep`` selects the columns returned."""
    value = F.col(column) if isinstance(column, str) else column
    violating = df.where(value.isNull())
    return violating.select(*keep) if keep else violating


def check_unique(df: DataFrame, column: Column | str) -> DataFrame:
    """Non-NULL values held by more than one row, with their row count."""
    value = F.col(column) if isinstance(column, str) else column
    counts = df.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.where(F.col("n_records") > 1)


def check_accepted_values(df: DataFrame, column: Column | str, values: list[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact comparison), with their row count."""
    value = F.col(column) if isinstance(column, str) else column
    outside = df.where(value.isNotNull() & ~value.isin(values))
    return outside.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n_records"))


def unit_profile(df: DataFrame, code: str, unit: str) -> DataFrame:
    """Every unit seen per code with its row count, the code's total and the unit's rank.

    Rank 1 is the code's most common unit (ties go to the smaller unit, NULL last); rows with a
    higher rank hold readings whose unit disagrees with the rest of their code. NULL codes and
    NULL units are groups of their own. Counting per (code, unit) combines partially before the
    shuffle, so a code holding most readings costs one row per task; the per-code ranking then
    sees one row per unit.
    """
    counts = df.groupBy(F.col(code).alias("code_text"), F.col(unit).alias("unit")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    per_code = Window.partitionBy("code_text")
    ranked = counts.select(
        "code_text", "unit", "readings",
        F.sum("readings").over(per_code).alias("code_readings"),
        F.row_number().over(per_code.orderBy(F.desc("readings"), F.asc_nulls_last("unit"))).alias("unit_rank"),
    )
    return ranked.orderBy(F.asc_nulls_last("code_text"), "unit_rank")


@dataclass(frozen=True)
class Check:
    """One declared check: ``rule`` is not_null, unique or accepted_values."""

    model: str
    column: str
    rule: str
    values: tuple[str, ...] = field(default_factory=tuple)


def _failures(df: DataFrame, check: Check) -> Column:
    """An aggregate expression counting the failures of ``check`` over ``df``."""
    value = F.col(check.column)
    if check.rule == "not_null":
        return F.count_if(value.isNull())
    if check.rule == "accepted_values":
        return F.count_distinct(F.when(~value.isin(list(check.values)), value))
    raise ValueError(check.rule)


def run_checks(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One row per check: model, column_name, rule, failures and status ('pass' or 'fail').

    Every check runs even when another fails. Failures count NULL rows (not_null), non-NULL
    values occurring more than once (unique), or distinct non-NULL values outside the list
    (accepted_values).
    """
    outcomes = []
    by_model: dict[str, list[Check]] = {}
    for check in checks:
        by_model.setdefault(check.model, []).append(check)
    for model, model_checks in by_model.items():
        df = models[model]
        simple = [c for c in model_checks if c.rule != "unique"]
        if simple:
            # One aggregation answers every non-unique check of the model; its single row is
            # then unfolded into one outcome row per check.
            row = df.agg(*[_failures(df, c).alias(f"c{i}") for i, c in enumerate(simple)])
            unfolded = F.explode(F.array(*[
                F.struct(
                    F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                    F.lit(c.rule).alias("rule"), F.col(f"c{i}").cast("long").alias("failures"),
                )
                for i, c in enumerate(simple)
            ]))
            outcomes.append(row.select(unfolded.alias("o")).select("o.*"))
        for c in model_checks:
            if c.rule == "unique":
                repeated = check_unique(df, c.column)
                outcomes.append(repeated.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                    F.lit(c.rule).alias("rule"), F.col("failures").cast("long"),
                ))
    result = outcomes[0]
    for more in outcomes[1:]:
        result = result.unionByName(more)
    return result.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def check_references(rows: DataFrame, reference: str, targets: DataFrame, prefix: str = "Patient/") -> DataFrame:
    """``(id, reference, reason)`` of the rows whose reference leads to none of ``targets``, repeated rows included.

    A reference resolves if it equals ``prefix`` followed by an ``id`` of ``targets``. ``reason`` is 'missing'
    for a NULL and 'unknown' for all else. Rows without a reference take no part in the join, where
    they would all meet in one task.
    """
    found = rows.select("id", F.col(reference).alias("reference"))
    known = targets.select(F.concat(F.lit(prefix), "id").alias("reference")).distinct()
    missing = found.where("reference is null").withColumn("reason", F.lit("missing"))
    return found.where("reference is not null").join(known, "reference", "left_anti").select("id", "reference", F.lit("unknown").alias("reason")).unionByName(missing)

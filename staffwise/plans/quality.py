"""Data-quality checks over the raw exports and the clean tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.vocabulary import COLUMN_WIDTHS, EMPLOYEE_STATUSES, TRAINING_OUTCOMES, TRAINING_TYPES
from staffwise.operators.cleaning import fold_to_domain
from staffwise.plans.clean import DATE_COLUMNS, department_spellings, distinct_rows

DEPT = "DepartmentType"


def _stack(rows: Iterable[DataFrame]) -> DataFrame:
    rows = list(rows)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Each distinct value of a column, NULL included as one row."""
    return df.select(col).distinct()


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, number_rows`` for each table."""
    return _stack(
        df.agg(F.count(F.lit(1)).alias("number_rows")).select(
            F.lit(name).alias("table_name"), "number_rows"
        )
        for name, df in tables.items()
    )


def parse_audit(df: DataFrame, table: str, cols: Iterable[str]) -> DataFrame:
    """``table_name, column_name, total, converted, failed`` for converted columns.

    One pass over the table; a missing raw value counts as failed.
    """
    cols = list(cols)
    counts = df.agg(F.count(F.lit(1)).alias("total"), *(F.count(c).alias(c) for c in cols))
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("converted")) for c in cols))
    return counts.select(F.lit(table).alias("table_name"), "total", F.inline(pairs)).select(
        "table_name", "column_name", "total", "converted", (F.col("total") - F.col("converted")).alias("failed")
    )


def date_parse_audit(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Parse audit of every date the cleaning jobs convert."""
    return _stack(parse_audit(clean[t], t, cols) for t, cols in DATE_COLUMNS.items())


def domain_check(df: DataFrame, col: str, allowed: Iterable[str], count_name: str = "rows") -> DataFrame:
    """Each value outside ``allowed`` (NULL included) with its row count."""
    allowed = list(allowed)
    bad = df.where(F.col(col).isNull() | ~F.col(col).isin(*allowed))
    return bad.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def status_domain_check(emp: DataFrame) -> DataFrame:
    return domain_check(emp, "EmployeeStatus", EMPLOYEE_STATUSES, "employees")


def referential_integrity(parent: DataFrame, key: str, children: Mapping[str, tuple[DataFrame, str]]):
    """Per child table: matched and unmatched parents, orphan rows and orphan ids.

    Each child is first reduced to one row per key with its row count, so a key
    holding a large share of the rows costs one partial aggregate, not a skewed
    join. A full outer join of parent keys and child keys then classifies both
    sides at once.
    """
    parent_keys = parent.select(F.col(key).alias("_k")).distinct().withColumn("_p", F.lit(True))
    out = []
    for name, (child, fk) in children.items():
        child_keys = child.groupBy(F.col(fk).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
        both = parent_keys.join(child_keys, "_k", "full")
        has_parent = F.col("_p").isNotNull()
        has_child = F.col("_rows").isNotNull()
        out.append(
            both.agg(
                F.count(F.when(has_parent & has_child, 1)).alias("matched_parents"),
                F.count(F.when(has_parent & ~has_child, 1)).alias("unmatched_parents"),
                F.coalesce(F.sum(F.when(~has_parent, F.col("_rows"))), F.lit(0))
                .cast("bigint")
                .alias("orphan_rows"),
                F.count(F.when(~has_parent, 1)).alias("orphan_ids"),
            ).select(F.lit(name).alias("child_table"), "*")
        )
    return _stack(out)


def length_violations(clean: Mapping[str, DataFrame], widths=COLUMN_WIDTHS) -> DataFrame:
    """Clean values longer than their declared width, one row per distinct value.

    Each table is read once, and only values that are too long leave the scan.
    """
    parts = []
    for table, limits in widths.items():
        if table not in clean:
            continue
        cells = F.array(
            *(
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(width).cast("int").alias("max_length"))
                for c, width in limits.items()
            )
        )
        long = clean[table].select(F.inline(F.filter(cells, lambda c: F.length(c["value"]) > c["max_length"])))
        parts.append(
            long.groupBy("column_name", "value", "max_length").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"),
                "column_name",
                "value",
                F.length("value").cast("int").alias("value_length"),
                "max_length",
                "rows",
            )
        )
    return _stack(parts)


def category_variants(raw_emp: DataFrame, raw_trn: DataFrame) -> DataFrame:
    """Raw spellings of each categorical value and the category each folds into."""
    emp_rows = distinct_rows(raw_emp, "employees")
    trn_rows = distinct_rows(raw_trn, "training")

    def counted(rows: DataFrame, raw_col: str) -> DataFrame:
        return rows.where(F.col(raw_col).isNotNull()).groupBy(F.col(raw_col).alias("raw_value")).agg(
            F.count(F.lit(1)).alias("rows")
        )

    def by_domain(rows, table, raw_col, clean_col, domain):
        c = counted(rows, raw_col)
        return c.select(
            F.lit(table).alias("table_name"),
            F.lit(clean_col).alias("column_name"),
            "raw_value",
            fold_to_domain("raw_value", domain).alias("canonical"),
            "rows",
        )

    dept_map = department_spellings(raw_emp).select(
        F.col("raw_value").alias("_trimmed"), F.col("canonical")
    )
    dept = counted(emp_rows, "department_type").withColumn("_trimmed", F.trim("raw_value"))
    dept = dept.join(dept_map, "_trimmed", "left").select(
        F.lit("employees").alias("table_name"),
        F.lit(DEPT).alias("column_name"),
        "raw_value",
        F.coalesce("canonical", "_trimmed").alias("canonical"),
        "rows",
    )
    return _stack(
        [
            by_domain(emp_rows, "employees", "employee_status", "EmployeeStatus", EMPLOYEE_STATUSES),
            dept,
            by_domain(trn_rows, "training", "training_outcome", "TrainingOutcome", TRAINING_OUTCOMES),
            by_domain(trn_rows, "training", "training_type", "TrainingType", TRAINING_TYPES),
        ]
    )


def employee_validation_flags(emp_with_raw_exit: DataFrame) -> DataFrame:
    """Clean employee rows failing at least one validation rule, with every flag.

    Expects the clean employee table plus ``raw_exit_date``, the trimmed raw exit
    text, to tell a missing exit date from one that did not parse.
    """
    e = emp_with_raw_exit
    widths = COLUMN_WIDTHS["employees"]
    too_long = None
    for col, w in widths.items():
        cond = F.coalesce(F.length(F.col(col)) > w, F.lit(False))
        too_long = cond if too_long is None else (too_long | cond)
    raw_exit = F.trim(F.col("raw_exit_date"))
    flags = e.select(
        "EmpID",
        F.col("StartDate").isNull().alias("bad_start_date"),
        (F.coalesce(raw_exit != "", F.lit(False)) & F.col("ExitDate").isNull()).alias("bad_exit_date"),
        F.col("DOB").isNull().alias("bad_dob"),
        (F.col("EmployeeStatus").isNull() | ~F.col("EmployeeStatus").isin(*EMPLOYEE_STATUSES)).alias(
            "bad_status"
        ),
        too_long.alias("too_long"),
        F.col("CurrentEmployeeRating").isNull().alias("null_rating"),
    )
    names = [c for c in flags.columns if c != "EmpID"]
    any_flag = None
    for c in names:
        any_flag = F.col(c) if any_flag is None else (any_flag | F.col(c))
    return flags.where(any_flag)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, filled values and distinct values of every column, per table.

    Null and empty text are not filled. Each table is read once; equal values are merged
    before they are shuffled.
    """
    profiles = []
    for name, df in tables.items():
        cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns))
        values = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count("*").alias("n"))
        # A row of zeros per column, so that an empty table is listed too.
        zeros = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], values.schema)
        filled = F.coalesce(F.col("value") != "", F.lit(False))
        profiles.append(
            values.unionByName(zeros).groupBy(F.lit(name).alias("table_name"), "column_name").agg(
                F.sum("n").alias("number_rows"),
                F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("filled"),
                F.count_if(filled).alias("distinct_values"),
            )
        )
    return _stack(profiles)

"""Reports on the dated histories of staff: clean department memberships and monthly turnover."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelens.operators.spans import merged_spans
from lakelens.plans.payroll import unknown_department_spells
from lakelens.session import shared_dir
from lakelens.sources.catalog import read_named_table
from lakelens.tables import read_tables

SPELL_COLUMNS = ("emp_no", "dept_no", "from_date", "to_date")


def merged_memberships(dept_emp: DataFrame, intake: DataFrame, departments: DataFrame) -> DataFrame:
    """Booked and waiting membership spells as one history without overlaps.

    An employee's overlapping or touching spells for a department become one. Spells of
    unknown departments are left out. Merging the same intake again changes nothing.
    """
    spells = dept_emp.select(*SPELL_COLUMNS).union(intake.select(*SPELL_COLUMNS))
    known = spells.join(departments.select("dept_no"), "dept_no", "left_semi")
    return merged_spans(known, ["emp_no", "dept_no"], "from_date", "to_date").select(*SPELL_COLUMNS)


def merge_intake(spark: SparkSession, folder: str, table: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Save the merged history as a catalog table and the spells of unknown departments as Parquet.

    ``table`` must not exist yet; a new name is made up if none is given. Both outputs lie in
    fresh folders of the shared folder, unless ``quarantine`` names another one.
    """
    dept_emp, intake, departments = read_tables(spark, folder, "dept_emp", "dept_emp_intake", "departments")
    unknown_department_spells(dept_emp, intake, departments).write.parquet(quarantine or shared_dir(spark, "unknown_departments"))
    table = table or f"department_history_{uuid.uuid4().hex[:8]}"
    history = merged_memberships(dept_emp, intake, departments)
    history.write.option("path", shared_dir(spark, "department_history")).saveAsTable(table)
    return read_named_table(spark, table)


def department_turnover(employees: DataFrame, dept_emp: DataFrame, salaries: DataFrame) -> DataFrame:
    """Per month and department: staff and payroll on the month's first day, joiners and leavers since the last.

    An employee counts in one department a month: that of the spell in force which began
    last, then the smallest code. Months run from the first spell's to the one after the last
    spell's. Departments without staff in a month and the one before have no row.
    """
    month = lambda day: F.trunc(day, "month")
    edges = dept_emp.agg(month(F.min("from_date")).alias("first"), F.add_months(month(F.max("from_date")), 1).alias("last")).first()
    first, last = F.lit(edges["first"]).cast("date"), F.lit(edges["last"]).cast("date")

    def by_month(spells: DataFrame, dept_no, salary) -> DataFrame:
        """A row for each month whose first day a spell covers."""
        begins = F.greatest(first, F.add_months(month(F.date_sub("from_date", 1)), 1))
        ends = F.least(last, month(F.date_sub(F.coalesce("to_date", F.date_add(last, 1)), 1)))
        months = F.when(begins <= ends, F.sequence(begins, ends, F.expr("interval 1 month")))
        age = -F.unix_date("from_date")
        return spells.select("emp_no", age.alias("age"), dept_no.alias("dept_no"), salary.alias("salary"), F.explode(months).alias("month"))

    # Both histories go through one aggregate, which thins them out before the shuffle.
    held = by_month(dept_emp, F.col("dept_no"), F.lit(None).cast("long")).withColumn("pays", F.lit(False))
    paid = by_month(salaries, F.lit(None).cast("string"), F.col("salary")).withColumn("pays", F.lit(True))
    latest = lambda pays, value: F.min(F.when(F.col("pays") == pays, F.struct("age", value)))[value]
    staff = held.union(paid).groupBy("emp_no", "month").agg(latest(False, "dept_no").alias("dept_no"), latest(True, "salary").alias("salary"))
    staff = staff.where("dept_no is not null").join(employees.select("emp_no"), "emp_no", "left_semi")

    # An employee has one row a month at most, so these windows stay small.
    timeline = Window.partitionBy("emp_no").orderBy("month")
    stays = lambda near, months: F.coalesce(
        (near("month").over(timeline) == F.add_months("month", months)) & (near("dept_no").over(timeline) == F.col("dept_no")), F.lit(False)
    )
    staff = staff.withColumn("came", ~stays(F.lag, -1)).withColumn("goes", ~stays(F.lead, 1))
    count = lambda value: value.cast("long")
    now = F.struct("month", F.lit(1).cast("long").alias("employees"), F.coalesce("salary", F.lit(0)).alias("payroll"), count(F.col("came")).alias("joined"), F.lit(0).cast("long").alias("left_dept"))
    none = F.lit(0).cast("long")
    later = F.struct(F.add_months("month", 1).alias("month"), none.alias("employees"), none.alias("payroll"), none.alias("joined"), count(F.col("goes")).alias("left_dept"))
    changes = staff.select("dept_no", F.explode(F.array(now, later)).alias("c")).select("dept_no", "c.*").where(F.col("month") <= last)
    sums = [F.sum(c).alias(c) for c in ("employees", "payroll", "joined", "left_dept")]
    return changes.groupBy("month", "dept_no").agg(*sums)


def department_turnover_job(spark: SparkSession, folder: str) -> DataFrame:
    return department_turnover(*read_tables(spark, folder, "employees", "dept_emp", "salaries"))


# ---- the reports restated in plain SQL over the table views, for checking ----

MERGED_MEMBERSHIPS_SQL = """
WITH s AS (
  SELECT DISTINCT emp_no, dept_no, from_date, to_date
  FROM (SELECT emp_no, dept_no, from_date, to_date FROM dept_emp UNION ALL SELECT emp_no, dept_no, from_date, to_date FROM dept_emp_intake)
  WHERE dept_no IN (SELECT dept_no FROM departments WHERE dept_no IS NOT NULL) AND from_date < to_date
), b AS (
  SELECT DISTINCT emp_no, dept_no, from_date FROM s WHERE NOT EXISTS (
    SELECT 1 FROM s o WHERE o.emp_no = s.emp_no AND o.dept_no = s.dept_no AND o.from_date < s.from_date AND o.to_date >= s.from_date)
), e AS (
  SELECT DISTINCT emp_no, dept_no, to_date FROM s WHERE NOT EXISTS (
    SELECT 1 FROM s o WHERE o.emp_no = s.emp_no AND o.dept_no = s.dept_no AND o.from_date <= s.to_date AND o.to_date > s.to_date)
)
SELECT emp_no, dept_no, from_date, min(to_date) AS to_date FROM b JOIN e USING (emp_no, dept_no) WHERE to_date > from_date GROUP BY ALL
"""
DEPARTMENT_TURNOVER_SQL = """
WITH m AS (
  SELECT unnest(generate_series(date_trunc('month', min(from_date)), date_trunc('month', max(from_date)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS month
  FROM dept_emp
), d AS (
  SELECT month, emp_no, dept_no FROM m JOIN dept_emp ON from_date <= month AND (to_date IS NULL OR to_date > month)
  WHERE emp_no IN (SELECT emp_no FROM employees)
  QUALIFY row_number() OVER (PARTITION BY month, emp_no ORDER BY from_date DESC, dept_no) = 1
), p AS (
  SELECT month, emp_no, salary FROM m JOIN salaries ON from_date <= month AND (to_date IS NULL OR to_date > month)
  QUALIFY row_number() OVER (PARTITION BY month, emp_no ORDER BY from_date DESC, salary) = 1
), r AS (
  SELECT month, emp_no, dept_no, salary FROM d LEFT JOIN p USING (month, emp_no)
), b AS (
  SELECT (month + INTERVAL 1 MONTH)::DATE AS month, emp_no, dept_no FROM r
)
SELECT month, dept_no, count(r.emp_no) AS employees, coalesce(sum(r.salary), 0)::BIGINT AS payroll,
  count(*) FILTER (WHERE b.emp_no IS NULL) AS joined, count(*) FILTER (WHERE r.emp_no IS NULL) AS left_dept
FROM (SELECT *, emp_no AS e FROM r) r FULL JOIN (SELECT *, emp_no AS e FROM b) b USING (month, dept_no, e)
WHERE month <= (SELECT max(month) FROM m) GROUP BY ALL
"""

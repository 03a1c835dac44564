"""Runnable workforce and hierarchy jobs over the HR export and the department tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfin.operators import hierarchy as hier
from sparkfin.operators import ledger as led
from sparkfin.operators import workforce as wf
from sparkfin.operators.datasets import calculated_columns
from sparkfin.plans.accounting import cents_half_up_sql
from sparkfin.session import new_work_dir, use_utc
from sparkfin.sources.employees import read_employee_export, write_employee_export
from sparkfin.sources.tables import read_table


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "staff_records")


def headcount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active headcount, remote and office shares, departments."""
    return wf.headcount_summary(_staff(spark, data_dir))


def headcount_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active headcount by department, employment type, country and legal entity."""
    return wf.headcount_breakdown(_staff(spark, data_dir))


def headcount_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active headcount by region through the default country lookup."""
    return wf.headcount_by_region(_staff(spark, data_dir), wf.country_regions_frame(spark))


def headcount_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active headcount by business function through the default department lookup."""
    return wf.headcount_by_function(_staff(spark, data_dir), wf.department_functions_frame(spark))


def headcount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running headcount over hire and leave months."""
    return wf.headcount_trend(_staff(spark, data_dir))


def hiring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active hires per start month for the latest 24 months with a hire."""
    return wf.hiring_trend(_staff(spark, data_dir))


def top_n_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top departments and countries by active headcount."""
    return wf.top_n_with_other(_staff(spark, data_dir))


def allocate_revenue(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """A year's ledger revenue split over regions by active headcount."""
    ledger = read_table(spark, data_dir, "product_ledger")
    total = (led.total_rows(ledger)
             .filter((F.col(led.METRIC) == led.REVENUE) & (F.year(led.MONTH) == year))
             .agg(F.sum(led.VALUE))).scalar()
    return wf.allocate_revenue(total, _staff(spark, data_dir), wf.country_regions_frame(spark))


def employee_export_refresh(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Replace the cached employee export with the HR records and read it back."""
    path = path or new_work_dir(spark, "employee_export")
    write_employee_export(_staff(spark, data_dir), path)
    return read_employee_export(spark, path)


#: Calculated fields of the employee export; dotted names are fields inside a struct.
EMPLOYEE_FORMULAS = (("in_us", "IF(workLocation.country == 'US', 1, 0)"), ("site", "workLocation.city + ', ' + workLocation.country"),
                     ("us_share", "SUM(in_us) / COUNT() * 100"), ("no_field", "workLocation.zip"))


def employee_calculated_fields(spark: SparkSession, data_dir: str, formulas=EMPLOYEE_FORMULAS) -> DataFrame:
    """Every person's calculated fields."""
    return calculated_columns(_staff(spark, data_dir), formulas).select("id", *[F.col(f"`{name}`") for name, _ in formulas])


def department_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every department with each department below it and the depth between them."""
    return hier.descendants(read_table(spark, data_dir, "dept_nodes"))


def department_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department forest: root, depth, path and ordered children per node."""
    return hier.department_tree(read_table(spark, data_dir, "dept_nodes"))


# Reference SQL (DuckDB, tables as views under their names) stating what the default runs return.

HEADCOUNT_SUMMARY_SQL = """
WITH a AS (SELECT * FROM staff_records WHERE roleState = 'ACTIVE'),
s AS (SELECT count(*) AS total, count(*) FILTER (WHERE isRemote) AS remote,
             count(DISTINCT CASE WHEN department IS NULL OR department = '' THEN 'Unknown' ELSE department END)
               AS departments FROM a)
SELECT total, remote, total - remote AS office,
       CASE WHEN total > 0 THEN remote * 100.0 / total ELSE 0 END AS remote_pct,
       CASE WHEN total > 0 THEN (total - remote) * 100.0 / total ELSE 0 END AS office_pct,
       departments, CASE WHEN departments > 0 THEN total * 1.0 / departments ELSE 0 END AS avg_per_department
FROM s
"""

HEADCOUNT_TREND_SQL = """
WITH e AS (
  SELECT substr(CASE WHEN startDate IS NOT NULL AND startDate <> '' THEN startDate
                     WHEN w2StartDate IS NOT NULL AND w2StartDate <> '' THEN w2StartDate END, 1, 7) AS month, 1 AS d
  FROM staff_records
  UNION ALL
  SELECT substr(endDate, 1, 7), -1 FROM staff_records WHERE endDate IS NOT NULL AND endDate <> ''),
g AS (SELECT month, count(*) FILTER (WHERE d > 0) AS hires, count(*) FILTER (WHERE d < 0) AS leavers
      FROM e WHERE month IS NOT NULL GROUP BY 1)
SELECT month, hires, leavers, CAST(sum(hires - leavers) OVER (ORDER BY month) AS BIGINT) AS headcount FROM g
"""

HIRING_TREND_SQL = """
SELECT * FROM (SELECT substr(startDate, 1, 7) AS month, count(*) AS hires FROM staff_records
               WHERE roleState = 'ACTIVE' AND startDate IS NOT NULL AND length(startDate) >= 7 GROUP BY 1)
ORDER BY month DESC LIMIT 24
"""

_ACTIVE = "(SELECT * FROM staff_records WHERE roleState = 'ACTIVE')"
_UNKNOWN = "CASE WHEN {c} IS NULL OR {c} = '' THEN 'Unknown' ELSE {c} END"
_LEGAL = "list_filter(customFields, lambda f: f.name = 'Legal Entity')[1].value"

HEADCOUNT_BREAKDOWN_SQL = f"""
WITH a AS (SELECT {_UNKNOWN.format(c='department')} AS department,
                  {_UNKNOWN.format(c='employmentType')} AS employment_type,
                  {_UNKNOWN.format(c='workLocation.country')} AS country,
                  {_UNKNOWN.format(c=_LEGAL)} AS legal_entity FROM {_ACTIVE} s),
l AS (SELECT 'department' AS dimension, department AS value FROM a
      UNION ALL SELECT 'employment_type', employment_type FROM a
      UNION ALL SELECT 'country', country FROM a UNION ALL SELECT 'legal_entity', legal_entity FROM a)
SELECT dimension, value, count(*) AS headcount, count(*) * 100.0 / (SELECT count(*) FROM a) AS share_pct
FROM l GROUP BY 1, 2
"""

_REGIONS = "(VALUES " + ", ".join(f"('{c}', '{r}')" for c, r in wf.COUNTRY_REGIONS) + ") AS lookup(country, region)"

HEADCOUNT_BY_REGION_SQL = f"""
SELECT coalesce(lookup.region, 'Other') AS region, count(*) AS headcount
FROM {_ACTIVE} s LEFT JOIN {_REGIONS} ON s.workLocation.country = lookup.country GROUP BY 1
"""

_FUNCTIONS = "(VALUES " + ", ".join(
    f"('{d}', '{f}', {i})" for i, (d, f) in enumerate(
        (d, f) for f, ds in wf.DEPARTMENT_FUNCTIONS for d in ds)) + ") AS lookup(department, function, priority)"

HEADCOUNT_BY_FUNCTION_SQL = f"""
WITH best AS (SELECT department, arg_min(function, priority) AS function FROM {_FUNCTIONS} GROUP BY 1)
SELECT coalesce(best.function, 'Other') AS function, count(*) AS headcount
FROM {_ACTIVE} s LEFT JOIN best ON s.department = best.department GROUP BY 1
"""

TOP_N_WITH_OTHER_SQL = f"""
WITH d AS (SELECT {_UNKNOWN.format(c='department')} AS value, count(*) AS headcount FROM {_ACTIVE} s GROUP BY 1),
c AS (SELECT {_UNKNOWN.format(c='workLocation.country')} AS value, count(*) AS headcount FROM {_ACTIVE} s GROUP BY 1),
rc AS (SELECT *, row_number() OVER (ORDER BY headcount DESC, value) AS rk FROM c)
SELECT 'department' AS dimension, CAST(rk AS INTEGER) AS rank, value, headcount
FROM (SELECT *, row_number() OVER (ORDER BY headcount DESC, value) AS rk FROM d) x WHERE rk <= 15
UNION ALL SELECT 'country', CAST(rk AS INTEGER), value, headcount FROM rc WHERE rk <= 10
UNION ALL SELECT 'country', 11, 'Other', sum(headcount) FROM rc WHERE rk > 10 HAVING sum(headcount) > 0
"""

DEPARTMENT_DESCENDANTS_SQL = """
WITH RECURSIVE walk(ancestor_id, descendant_id, depth, path) AS (
  SELECT id, id, 0, [id] FROM dept_nodes
  UNION ALL
  SELECT w.ancestor_id, n.id, w.depth + 1, list_append(w.path, n.id)
  FROM walk w JOIN dept_nodes n ON n.parent_id = w.descendant_id
  WHERE NOT list_contains(w.path, n.id))
SELECT ancestor_id, descendant_id, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY 1, 2
"""

ALLOCATE_REVENUE_SQL = f"""
WITH total AS (SELECT sum(value) AS t FROM product_ledger WHERE metric_type = 'CSM Revenue'
               AND product_category = 'Total' AND year(month_year) = 2025),
r AS ({HEADCOUNT_BY_REGION_SQL}),
n AS (SELECT sum(headcount) AS n FROM r)
SELECT region, headcount, headcount * 100.0 / n AS share_pct,
       CAST({cents_half_up_sql("CAST(t * 100 AS HUGEINT) * headcount", "n")} AS DECIMAL(18,2)) AS allocated
FROM r, n, total
"""

EMPLOYEE_CALCULATED_FIELDS_SQL = """
SELECT id, CASE WHEN workLocation.country = 'US' THEN 1.0 ELSE 0.0 END AS in_us, workLocation.city || ', ' || workLocation.country AS site,
  (SELECT count(*) FILTER (workLocation.country = 'US') * 100.0 / count(*) FROM staff_records) AS us_share, CAST(NULL AS DOUBLE) AS no_field
FROM staff_records
"""

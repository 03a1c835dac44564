"""Workforce reports over the HR export: headcount, breakdowns, lookups and trends.

Active staff are records whose ``roleState`` is exactly ``ACTIVE``. Lookup tables (country to
region, department to function) are small caller-supplied DataFrames joined by broadcast; their
size is bounded by the number of countries or departments, not by headcount.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfin.functions.ratios import share_pct

ACTIVE = "ACTIVE"
UNKNOWN = "Unknown"
OTHER = "Other"
LEGAL_ENTITY = "Legal Entity"

# Default country-to-region lookup: (country code, region).
COUNTRY_REGIONS = (
    ("US", "North America"), ("CA", "North America"), ("MX", "North America"),
    ("GB", "Europe"), ("IE", "Europe"), ("NL", "Europe"), ("PL", "Europe"), ("DE", "Europe"),
    ("ES", "Europe"), ("PT", "Europe"),
    ("BR", "South America"), ("AR", "South America"), ("CO", "South America"),
    ("IN", "Asia Pacific"), ("PH", "Asia Pacific"), ("AU", "Asia Pacific"), ("JP", "Asia Pacific"),
    ("SG", "Asia Pacific"), ("NZ", "Asia Pacific"),
    ("AE", "Middle East & Africa"), ("NG", "Middle East & Africa"), ("KE", "Middle East & Africa"),
    ("ZA", "Middle East & Africa"),
)

# Default department-to-function lookup, in priority order: (function, departments).
DEPARTMENT_FUNCTIONS = (
    ("Engineering", ("Platform Engineering", "Network Ops", "Data Science", "Security", "Mobile Apps",
                     "Internal Tools", "Research")),
    ("Sales", ("Account Executives", "Sales Development", "Solutions Engineering", "Revenue Ops",
               "Partnerships")),
    ("Operations", ("Support Desk", "Carrier Relations", "Billing Ops", "Porting Desk", "Facilities",
                    "Procurement", "Quality")),
    ("Product", ("Product Management", "Product Marketing", "Design")),
    ("Customer Success", ("Customer Success", "Training")),
    ("Marketing", ("Brand Marketing", "Field Events", "Product Marketing")),
    ("G&A", ("Finance", "Legal", "People", "Compliance")),
)


def country_regions_frame(spark: SparkSession, rows: Sequence[tuple[str, str]] = COUNTRY_REGIONS) -> DataFrame:
    return spark.createDataFrame(list(rows), "country string, region string")


def department_functions_frame(spark: SparkSession, groups=DEPARTMENT_FUNCTIONS) -> DataFrame:
    """``department, function, priority`` rows; a lower priority wins for a repeated department."""
    rows, priority = [], 0
    for function, departments in groups:
        for d in departments:
            rows.append((d, function, priority))
            priority += 1
    return spark.createDataFrame(rows, "department string, function string, priority int")


def active(staff: DataFrame) -> DataFrame:
    return staff.filter(F.col("roleState") == ACTIVE)


def or_unknown(c: Column | str) -> Column:
    """NULL or empty text becomes ``Unknown``; any other text is kept exactly."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | (c == ""), F.lit(UNKNOWN)).otherwise(c)


def country() -> Column:
    return F.col("workLocation").getField("country")


def legal_entity() -> Column:
    """Value of the first custom field named exactly ``Legal Entity``."""
    first = F.get(F.filter(F.col("customFields"), lambda f: f.getField("name") == LEGAL_ENTITY), 0)
    return first.getField("value")


def headcount_summary(staff: DataFrame) -> DataFrame:
    """Active total, remote and office counts and shares, departments and mean per department."""
    a = active(staff)
    s = a.agg(F.count(F.lit(1)).alias("total"),
              F.count_if(F.col("isRemote") == F.lit(True)).alias("remote"),
              F.count_distinct(or_unknown("department")).alias("departments"))
    s = s.withColumn("office", F.col("total") - F.col("remote"))
    return s.select(
        "total", "remote", "office",
        share_pct("remote", "total").alias("remote_pct"), share_pct("office", "total").alias("office_pct"),
        "departments",
        F.when(F.col("departments") > 0, F.col("total") / F.col("departments")).otherwise(F.lit(0.0))
        .alias("avg_per_department"))


def headcount_breakdown(staff: DataFrame) -> DataFrame:
    """Active headcount per value of department, employment type, country and legal entity."""
    a = active(staff).select(
        or_unknown("department").alias("department"), or_unknown("employmentType").alias("employment_type"),
        or_unknown(country()).alias("country"), or_unknown(legal_entity()).alias("legal_entity"))
    long = a.selectExpr("stack(4, 'department', department, 'employment_type', employment_type, "
                        "'country', country, 'legal_entity', legal_entity) AS (dimension, value)")
    g = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("headcount"))
    total = active(staff).agg(F.count(F.lit(1))).scalar()
    return g.select("dimension", "value", "headcount", share_pct(F.col("headcount"), total).alias("share_pct"))


def with_region(staff: DataFrame, regions: DataFrame) -> DataFrame:
    lookup = F.broadcast(regions.select(F.col("country").alias("_country"), "region"))
    j = staff.join(lookup, country() == F.col("_country"), "left")
    return j.withColumn("region", F.coalesce(F.col("region"), F.lit(OTHER))).drop("_country")


def headcount_by_region(staff: DataFrame, regions: DataFrame) -> DataFrame:
    """Active headcount by region; countries missing from the lookup are Other."""
    return with_region(active(staff), regions).groupBy("region").agg(F.count(F.lit(1)).alias("headcount"))


def headcount_by_function(staff: DataFrame, functions: DataFrame) -> DataFrame:
    """Active headcount by business function; the lowest priority wins; unlisted is Other."""
    lookup = functions.groupBy(F.col("department").alias("_dept")).agg(
        F.min_by("function", "priority").alias("function"))
    j = active(staff).join(F.broadcast(lookup), F.col("department") == F.col("_dept"), "left")
    return (j.withColumn("function", F.coalesce(F.col("function"), F.lit(OTHER)))
            .groupBy("function").agg(F.count(F.lit(1)).alias("headcount")))


def start_text() -> Column:
    sd, w2 = F.col("startDate"), F.col("w2StartDate")
    return (F.when(sd.isNotNull() & (sd != ""), sd)
            .when(w2.isNotNull() & (w2 != ""), w2))


def headcount_trend(staff: DataFrame) -> DataFrame:
    """Running headcount of all staff by month of hire (+1) and leaving (-1) events."""
    end = F.col("endDate")
    events = staff.select(
        F.substring(start_text(), 1, 7).alias("hire_month"),
        F.when(end.isNotNull() & (end != ""), F.substring(end, 1, 7)).alias("leave_month"))
    long = events.selectExpr("stack(2, hire_month, 1, leave_month, -1) AS (month, delta)").filter(
        F.col("month").isNotNull())
    g = long.groupBy("month").agg(F.count_if(F.col("delta") > 0).alias("hires"),
                                  F.count_if(F.col("delta") < 0).alias("leavers"))
    # One row per event month: the running total is a window over a calendar-sized table.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.select("month", "hires", "leavers", F.sum(F.col("hires") - F.col("leavers")).over(w).alias("headcount"))


def hiring_trend(staff: DataFrame, months: int = 24) -> DataFrame:
    """Active hires per start month, for the latest ``months`` months with a hire."""
    sd = F.col("startDate")
    hires = (active(staff).filter(sd.isNotNull() & (F.length(sd) >= 7))
             .groupBy(F.substring(sd, 1, 7).alias("month")).agg(F.count(F.lit(1)).alias("hires")))
    return hires.orderBy(F.desc("month")).limit(months)


def top_n_with_other(staff: DataFrame, departments: int = 15, countries: int = 10) -> DataFrame:
    """Top departments, and top countries with the rest folded into Other."""
    a = active(staff)
    dept = a.groupBy(or_unknown("department").alias("value")).agg(F.count(F.lit(1)).alias("headcount"))
    w = Window.orderBy(F.desc("headcount"), F.asc("value"))
    top_dept = (dept.orderBy(F.desc("headcount"), F.asc("value")).limit(departments)
                .select(F.lit("department").alias("dimension"), F.row_number().over(w).cast("int").alias("rank"),
                        "value", "headcount"))
    ctry = a.groupBy(or_unknown(country()).alias("value")).agg(F.count(F.lit(1)).alias("headcount"))
    # One row per country: rank, then fold everything past the top into Other in the same pass.
    ranked = ctry.withColumn("rank", F.row_number().over(w).cast("int"))
    kept = F.col("rank") <= countries
    folded = ranked.select(F.when(kept, F.col("rank")).otherwise(F.lit(countries + 1)).alias("rank"),
                           F.when(kept, F.col("value")).otherwise(F.lit(OTHER)).alias("value"), "headcount")
    top_c = (folded.groupBy("rank", "value").agg(F.sum("headcount").cast("bigint").alias("headcount"))
             .filter(F.col("headcount") > 0)
             .select(F.lit("country").alias("dimension"), "rank", "value", "headcount"))
    return top_dept.unionByName(top_c)


def allocate_revenue(total_revenue: Column, staff: DataFrame, regions: DataFrame) -> DataFrame:
    """Split ``total_revenue`` (a scalar column) over regions by share of active staff.

    Each region's part is rounded to cents on its own, so parts may miss the total by cents.
    """
    by_region = headcount_by_region(staff, regions)
    all_active = active(staff).agg(F.count(F.lit(1))).scalar()
    allocated = F.round(total_revenue.cast("decimal(38,10)") * F.col("headcount") / all_active, 2)
    return by_region.select("region", "headcount", share_pct(F.col("headcount"), all_active).alias("share_pct"),
                            allocated.cast("decimal(18,2)").alias("allocated"))

"""Sales reporting over the star schema: one fact table and three dimensions.

The warehouse declares no keys, so the joins keep the warehouse's semantics: a
fact with no matching dimension row disappears, a dimension key present twice
joins twice, and repeated fact rows each count.

Plan shape, chosen for very large fact tables:

* the date dimension is a calendar (one row per day), which the planner broadcasts
  within the session's limit, so the date join costs no shuffle;
* facts are summed per (customer or product, month) *before* the customer or
  product join. The partial aggregate runs map-side, so a customer holding a
  large share of all lines arrives at the join as one row per month instead of
  millions of lines, and the join input shrinks to the size of its result;
* customer and product sides are left to the planner: AQE broadcasts them while
  they are small and uses a shuffled join with skew splitting once they grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.functions.sketches import approx_distinct
from lakeshape.sources.tables import read_table

REVENUE = "decimal(28,0)"
FLAGSHIP_VIEW = "SalesRevenueByPeriodAndRegion"


class Star:
    """The four star tables of one landed folder."""

    def __init__(self, spark: SparkSession, base: str) -> None:
        self.spark = spark
        self.fact = read_table(spark, base, "fact_sales_order")
        self.date = read_table(spark, base, "dim_date")
        self.customer = read_table(spark, base, "dim_customer")
        self.product = read_table(spark, base, "dim_product")

    def calendar(self, *cols: str) -> DataFrame:
        """Date dimension columns for the date join."""
        return self.date.select("DateKey", *cols)


def _dated(star: Star, *date_cols: str, fact_cols: tuple[str, ...] = ("SalesTotal",)) -> DataFrame:
    """Fact rows joined to the calendar (inner: undated facts drop)."""
    fact = star.fact.select("SalesOrderDateKey", *[c for c in fact_cols if c != "SalesOrderDateKey"])
    return fact.join(star.calendar(*date_cols), F.col("SalesOrderDateKey") == F.col("DateKey")).drop("DateKey")


def _sum_revenue(col: str = "SalesTotal", name: str = "SalesRevenue") -> F.Column:
    return F.sum(col).cast(REVENUE).alias(name)


def revenue_by_customer_attrs(star: Star, date_cols: list[str], customer_cols: dict[str, str]) -> DataFrame:
    """Revenue grouped by calendar columns and customer columns over the star join.

    ``customer_cols`` maps output names to dim_customer columns. Facts are first
    summed per (CustomerKey, calendar columns), then joined to the customers.
    """
    per_customer = (
        _dated(star, *date_cols, fact_cols=("CustomerKey", "SalesTotal"))
        .groupBy("CustomerKey", *date_cols)
        .agg(F.sum("SalesTotal").alias("part"))
    )
    cust = star.customer.select("CustomerKey", *[F.col(src).alias(dst) for dst, src in customer_cols.items()])
    return (
        per_customer.join(cust, "CustomerKey")
        .groupBy(*date_cols, *customer_cols)
        .agg(_sum_revenue("part"))
    )


def sales_revenue_by_period_region(spark: SparkSession, base: str) -> DataFrame:
    """Flagship view: revenue per calendar year, month and customer country region.

    The result is also registered as the temporary view
    ``SalesRevenueByPeriodAndRegion`` so that SQL users can query it by name.
    """
    star = Star(spark, base)
    out = revenue_by_customer_attrs(star, ["Year", "Month", "MonthName"], {"SalesRegion": "CountryRegion"})
    out = out.select("Year", "Month", "MonthName", "SalesRegion", "SalesRevenue")
    out.createOrReplaceTempView(FLAGSHIP_VIEW)
    return out


def sales_revenue_by_year_region(spark: SparkSession, base: str) -> DataFrame:
    """Yearly revenue per customer country region."""
    star = Star(spark, base)
    out = revenue_by_customer_attrs(star, ["Year"], {"SalesRegion": "CountryRegion"})
    return out.select("Year", "SalesRegion", "SalesRevenue")


def sales_revenue_model_view(spark: SparkSession, base: str) -> DataFrame:
    """The flagship view in reporting types: 64-bit year and month, revenue as double."""
    v = sales_revenue_by_period_region(spark, base)
    return v.select(
        F.col("Year").cast("bigint").alias("Year"),
        F.col("Month").cast("bigint").alias("Month"),
        "MonthName",
        "SalesRegion",
        F.col("SalesRevenue").cast("double").alias("SalesRevenue"),
    )


def sales_region_cumulative_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue per region with its running total.

    The window runs over the already aggregated months of a region (a few dozen
    rows per region), never over fact rows.
    """
    star = Star(spark, base)
    monthly = revenue_by_customer_attrs(star, ["Year", "Month"], {"SalesRegion": "CountryRegion"})
    w = Window.partitionBy("SalesRegion").orderBy("Year", "Month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "SalesRegion",
        "Year",
        "Month",
        "SalesRevenue",
        F.sum(F.coalesce("SalesRevenue", F.lit(0))).over(w).cast("decimal(38,0)").alias("cumulative_revenue"),
    )


def sales_customers_per_month_approx(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct buying customers per (year, month, region).

    Facts are reduced to distinct (customer, month) before the customer join; the
    count is a mergeable HLL sketch (exact for small groups, about 0.8% error for
    large ones).
    """
    star = Star(spark, base)
    buyers = _dated(star, "Year", "Month", fact_cols=("CustomerKey",)).select("CustomerKey", "Year", "Month").distinct()
    cust = star.customer.select("CustomerKey", F.col("CountryRegion").alias("SalesRegion"))
    return (
        buyers.join(cust, "CustomerKey")
        .groupBy("Year", "Month", "SalesRegion")
        .agg(approx_distinct("CustomerKey", lg_k).cast("bigint").alias("customers"))
    )


def sales_revenue_by_category_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue and units per product category."""
    star = Star(spark, base)
    per_product = (
        _dated(star, "Year", "Month", fact_cols=("ProductKey", "Quantity", "SalesTotal"))
        .groupBy("ProductKey", "Year", "Month")
        .agg(F.sum("SalesTotal").alias("rev"), F.sum("Quantity").alias("units"))
    )
    prod = star.product.select("ProductKey", "Category")
    return (
        per_product.join(prod, "ProductKey")
        .groupBy("Year", "Month", "Category")
        .agg(_sum_revenue("rev"), F.sum("units").cast("bigint").alias("Units"))
    )


def sales_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue, distinct orders and joined line count."""
    star = Star(spark, base)
    return (
        _dated(star, "DateAltKey", fact_cols=("SalesOrderKey", "SalesTotal"))
        .groupBy("DateAltKey")
        .agg(
            _sum_revenue(),
            F.count_distinct("SalesOrderKey").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def sales_revenue_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per year and day of the week (Sunday = 1)."""
    star = Star(spark, base)
    return _dated(star, "Year", "DayOfWeek", "WeekDayName").groupBy("Year", "DayOfWeek", "WeekDayName").agg(_sum_revenue())


def sales_top_products_by_year(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue per year (ties: smaller key).

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so each task ships at most ``k`` products per year.
    """
    star = Star(spark, base)
    per_product = (
        _dated(star, "Year", fact_cols=("ProductKey", "SalesTotal"))
        .groupBy("Year", "ProductKey")
        .agg(_sum_revenue())
        .filter(F.col("SalesRevenue").isNotNull())
    )
    w = Window.partitionBy("Year").orderBy(F.col("SalesRevenue").desc(), F.col("ProductKey").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("Year", F.col("rank").cast("int").alias("rank"), "ProductKey", "SalesRevenue")
    )


def sales_order_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per sales order: lines, units and order total (no dimension joined)."""
    fact = read_table(spark, base, "fact_sales_order")
    return fact.groupBy("SalesOrderKey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.sum("SalesTotal").cast(REVENUE).alias("order_total"),
    )


def sales_order_value_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per order year.

    An order's year comes from its earliest date key. ``percentile_approx`` keeps a
    mergeable sketch per year with rank error 1/``accuracy`` and returns actual
    order totals.
    """
    fact = read_table(spark, base, "fact_sales_order")
    orders = (
        fact.groupBy("SalesOrderKey")
        .agg(F.sum("SalesTotal").alias("order_total"), F.min("SalesOrderDateKey").alias("first_key"))
        .filter(F.col("order_total").isNotNull())
        .withColumn("year", F.floor(F.col("first_key") / 10000).cast("int"))
    )
    q = F.percentile_approx("order_total", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.groupBy("year")
        .agg(q.alias("q"))
        .select(
            "year",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def _key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Number of dimension rows per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


FACT_COLUMNS = ["SalesOrderKey", "SalesOrderDateKey", "ProductKey", "CustomerKey", "Quantity", "SalesTotal"]


def sales_orphan_facts(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows the star join drops, flagged by the dimension they miss.

    Anti joins against the dimensions as they stand let Spark split a customer that
    holds a large share of all facts."""
    star = Star(spark, base)
    fact = star.fact.select(*FACT_COLUMNS)
    dates = star.date.select(F.col("DateKey").alias("SalesOrderDateKey"))
    customers = star.customer.select("CustomerKey")
    known_dates = dates.distinct().withColumn("dated", F.lit(True))
    no_customer = fact.join(customers, "CustomerKey", "left_anti").join(known_dates, "SalesOrderDateKey", "left")
    only_no_date = fact.join(dates, "SalesOrderDateKey", "left_anti").join(customers, "CustomerKey", "left_semi")
    return no_customer.select(
        *FACT_COLUMNS, F.col("dated").isNull().alias("missing_date"), F.lit(True).alias("missing_customer")
    ).unionByName(
        only_no_date.select(*FACT_COLUMNS, F.lit(True).alias("missing_date"), F.lit(False).alias("missing_customer"))
    )


def sales_revenue_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per fact year: all revenue, revenue of orphan facts, and star-joined revenue
    (where duplicated dimension keys count repeatedly).

    Facts are summed per (date key, customer key) map-side first, so the joins
    with the dimension key counts see one row per pair instead of every line."""
    star = Star(spark, base)
    pairs = star.fact.groupBy("SalesOrderDateKey", "CustomerKey").agg(F.sum("SalesTotal").alias("total"))
    dates = _key_counts(star.date, "DateKey", "date_rows")
    custs = _key_counts(star.customer, "CustomerKey", "customer_rows")
    m = (
        pairs.join(dates, F.col("SalesOrderDateKey") == F.col("DateKey"), "left")
        .join(custs, "CustomerKey", "left")
        .withColumns({"date_rows": F.coalesce("date_rows", F.lit(0)), "customer_rows": F.coalesce("customer_rows", F.lit(0))})
    )
    year = F.floor(F.col("SalesOrderDateKey") / 10000).cast("int")
    orphan = (F.col("date_rows") == 0) | (F.col("customer_rows") == 0)
    zero = F.lit(0).cast(REVENUE)
    return (
        m.groupBy(year.alias("year"))
        .agg(
            F.sum("total").alias("fact"),
            F.sum(F.when(orphan, F.col("total"))).alias("orphan"),
            F.sum(F.col("total") * F.col("date_rows") * F.col("customer_rows")).alias("joined"),
        )
        .select(
            "year",
            F.coalesce(F.col("fact").cast(REVENUE), zero).alias("fact_revenue"),
            F.coalesce(F.col("orphan").cast(REVENUE), zero).alias("orphan_revenue"),
            F.coalesce(F.col("joined").cast(REVENUE), zero).alias("joined_revenue"),
        )
    )


def sales_revenue_conformed(spark: SparkSession, base: str) -> DataFrame:
    """Flagship revenue after conforming the dimensions: one date row per key, one
    customer row per key (region trimmed; disagreeing rows resolve to the smallest
    non-NULL value), so duplicates no longer multiply revenue."""
    star = Star(spark, base)
    dates = star.date.groupBy("DateKey").agg(F.max("Year").alias("Year"), F.max("Month").alias("Month"), F.max("MonthName").alias("MonthName"))
    custs = star.customer.groupBy("CustomerKey").agg(F.min(F.trim("CountryRegion")).alias("SalesRegion"))
    per_customer = (
        star.fact.select("SalesOrderDateKey", "CustomerKey", "SalesTotal")
        .join(dates, F.col("SalesOrderDateKey") == F.col("DateKey"))
        .groupBy("CustomerKey", "Year", "Month", "MonthName")
        .agg(F.sum("SalesTotal").alias("part"))
    )
    return (
        per_customer.join(custs, "CustomerKey")
        .groupBy("Year", "Month", "MonthName", "SalesRegion")
        .agg(_sum_revenue("part"))
    )


def sales_stratified_sample(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of joined sales lines: every joined row is kept
    independently with probability ``fraction``, which samples each region at the
    same rate however large or small it is.

    The draw is a hash of the seed, the row's values and, for rows that are equal, their
    running number, so the same rows give the same sample however they are stored.
    """
    star = Star(spark, base)
    columns = ["SalesOrderKey", "ProductKey", "CustomerKey", "Year", "Month", "SalesRegion", "SalesTotal"]
    fact = star.fact.select("SalesOrderKey", "SalesOrderDateKey", "ProductKey", "CustomerKey", "SalesTotal")
    custs = star.customer.select("CustomerKey", F.col("CountryRegion").alias("SalesRegion"))
    joined = fact.join(star.calendar("Year", "Month"), F.col("SalesOrderDateKey") == F.col("DateKey")).join(custs, "CustomerKey")
    equal = joined.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    rows = equal.select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), "n")).alias("number"))
    u = F.xxhash64(F.lit(seed), *columns, "number").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return rows.filter(u < fraction).select(*columns)


def customer_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Customer keys on two or more dimension rows, with how many rows are distinct
    (all ten columns compared, NULL equal to NULL)."""
    cust = read_table(spark, base, "dim_customer")
    return (
        cust.groupBy("CustomerKey")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct(*cust.columns)).alias("distinct_rows"),
        )
        .filter(F.col("row_count") >= 2)
    )


def customer_lifetime_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Per customer key in the fact: revenue, distinct orders, first and last date key."""
    fact = read_table(spark, base, "fact_sales_order")
    return fact.groupBy("CustomerKey").agg(
        F.sum("SalesTotal").cast(REVENUE).alias("revenue"),
        F.count_distinct("SalesOrderKey").alias("orders"),
        F.min("SalesOrderDateKey").alias("first_date_key"),
        F.max("SalesOrderDateKey").alias("last_date_key"),
    )

"""Customer and basket analytics over the sales star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.graph import connected_components
from lakeshape.operators.pairs import pair_counts
from lakeshape.sources.tables import read_table


def _norm(c: str) -> F.Column:
    return F.lower(F.trim(F.col(c)))


def identity_links(customers: DataFrame) -> DataFrame:
    """Edges linking customer keys that share a first name, last name and postal
    code (trimmed, case ignored, all present). Each key is linked to the smallest
    key of every identity it carries, so a group of n keys yields n edges, never
    all n² pairs."""
    ident = customers.select(
        "CustomerKey", _norm("FirstName").alias("f"), _norm("LastName").alias("l"), _norm("PostalCode").alias("p")
    ).filter(F.col("f").isNotNull() & F.col("l").isNotNull() & F.col("p").isNotNull())
    anchors = ident.groupBy("f", "l", "p").agg(F.min("CustomerKey").alias("anchor"))
    return ident.join(anchors, ["f", "l", "p"]).select(F.col("CustomerKey").alias("src"), F.col("anchor").alias("dst"))


def customer_identity_groups(spark: SparkSession, base: str) -> DataFrame:
    """One row per customer key with ``group_id``, the smallest key among the keys
    transitively linked to it by a shared name and postal code."""
    customers = read_table(spark, base, "dim_customer")
    nodes = customers.select(F.col("CustomerKey").alias("node")).filter(F.col("node").isNotNull())
    groups = connected_components(nodes, identity_links(customers))
    return groups.select(F.col("node").alias("CustomerKey"), F.col("component").alias("group_id"))


def product_pair_counts(spark: SparkSession, base: str, min_support: int = 5) -> DataFrame:
    """Unordered product pairs bought in the same sales order, with the number of
    orders holding both; pairs below ``min_support`` orders are left out."""
    fact = read_table(spark, base, "fact_sales_order")
    pairs = pair_counts(fact, "SalesOrderKey", "ProductKey", min_support)
    return pairs.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("baskets").alias("orders")
    )


# RFM segments: (name, recency score range, frequency+value score range), first match wins.
SEGMENTS = [
    ("Champions", (4, 5), (8, 10)),
    ("Loyal", (3, 5), (6, 10)),
    ("Promising", (4, 5), (2, 5)),
    ("Needs attention", (3, 3), (2, 5)),
    ("At risk", (1, 2), (6, 10)),
    ("Hibernating", (1, 2), (2, 5)),
]


def rfm_table(spark: SparkSession, base: str) -> DataFrame:
    """Per customer key of the fact: days since the last order (against the
    latest order date in the data, one scalar read back), distinct orders and
    revenue. A key that is no date counts as no date."""
    fact = read_table(spark, base, "fact_sales_order")
    day = F.try_to_timestamp(F.col("SalesOrderDateKey").cast("string"), F.lit("yyyyMMdd")).cast("date")
    per_customer = fact.groupBy("CustomerKey").agg(
        F.max(day).alias("last_day"),
        F.count_distinct("SalesOrderKey").alias("frequency"),
        F.coalesce(F.sum("SalesTotal"), F.lit(0)).cast("decimal(28,0)").alias("monetary"),
    )
    as_of = fact.agg(F.max(day)).first()[0]
    return per_customer.select(
        "CustomerKey", F.datediff(F.lit(as_of), "last_day").alias("recency_days"), "frequency", "monetary"
    )


def _score(col: str, cuts: list[float], higher_is_better: bool) -> F.Column:
    """1..5 quintile score from four cut points."""
    c = F.col(col).cast("double")
    rank = F.lit(1)
    for cut in cuts:
        rank = rank + F.when(c > F.lit(cut), 1).otherwise(0)
    return rank if higher_is_better else F.lit(6) - rank


def customer_value_segments(spark: SparkSession, base: str, relative_error: float = 0.001) -> DataFrame:
    """Recency, frequency and value scores (1..5 by quintile) and a named segment
    per customer key, with the customer's region when the dimension knows it.

    Quintile cut points come from one approximate-quantile pass (twelve numbers
    reach the driver); scoring is a plain projection.
    """
    rfm = rfm_table(spark, base)
    probs = [0.2, 0.4, 0.6, 0.8]
    r_cuts, f_cuts, m_cuts = rfm.select(
        F.col("recency_days").cast("double"), F.col("frequency").cast("double"), F.col("monetary").cast("double")
    ).approxQuantile(["recency_days", "frequency", "monetary"], probs, relative_error)
    scored = rfm.select(
        "*",
        _score("recency_days", r_cuts, higher_is_better=False).alias("r_score"),
        _score("frequency", f_cuts, higher_is_better=True).alias("f_score"),
        _score("monetary", m_cuts, higher_is_better=True).alias("m_score"),
    )
    fm = F.col("f_score") + F.col("m_score")
    segment = None
    for name, (r_lo, r_hi), (fm_lo, fm_hi) in SEGMENTS:
        cond = F.col("r_score").between(r_lo, r_hi) & fm.between(fm_lo, fm_hi)
        segment = F.when(cond, F.lit(name)) if segment is None else segment.when(cond, F.lit(name))
    regions = read_table(spark, base, "dim_customer").groupBy("CustomerKey").agg(
        F.min(F.trim("CountryRegion")).alias("SalesRegion")
    )
    return scored.withColumn("segment", segment.otherwise(F.lit("Other"))).join(regions, "CustomerKey", "left").select(
        "CustomerKey", "SalesRegion", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score", "segment"
    )


MONTHS_PER_WORD = 60


def customer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each later month, and which share.

    A customer's active months are bits that tasks merge on the way, so a customer with very many lines is one
    small row per task, and the sales are never joined with themselves. Sales without a real date are left out.
    """
    date = F.try_to_timestamp(F.col("SalesOrderDateKey").cast("string"), F.lit("yyyyMMdd"))
    date = F.when(F.col("SalesOrderDateKey").between(1_01_01, 9999_12_31), date)
    sales = read_table(spark, base, "fact_sales_order").select("CustomerKey", (F.year(date) * 12 + F.month(date) - 1).alias("month")).filter("month is not null")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("month") % MONTHS_PER_WORD)
    words = sales.groupBy("CustomerKey", F.floor(F.col("month") / MONTHS_PER_WORD).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    months = F.filter(F.sequence(F.lit(0), F.lit(MONTHS_PER_WORD - 1)), lambda m: F.getbit("bits", m) == 1)
    words = words.select("CustomerKey", F.transform(months, lambda m: F.col("word") * MONTHS_PER_WORD + m).alias("months"))
    customers = words.groupBy("CustomerKey").agg(F.flatten(F.collect_list("months")).alias("months"))
    active = customers.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", "month").agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.filter("first = month").select("first", F.col("customers").alias("size"))
    cohort = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    return counts.join(sizes, "first").select(
        cohort.alias("cohort_month"), (F.col("month") - F.col("first")).alias("months_later"), "customers", (F.col("customers") / F.col("size")).alias("retained")
    )

"""Population projections: a wide file with a packed series key, cleaned into a
typed table, then summed into trends per scenario and area.

The clean load is a chain of narrow projections and filters (no shuffle). The
trend queries sum the wide rows per group first and unpivot afterwards, so the
shuffle carries one wide row per group instead of one row per year.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators import shaping
from lakeshape.plans.common import job_lakehouse
from lakeshape.sources.files import read_tsv
from lakeshape.sources.lakehouse import Lakehouse
from lakeshape.sources.tables import read_table

# Parts of the packed series key, in order, and the key column's name in the file header.
KEY_PARTS = ["freq", "projection", "sex", "age", "unit", "geo"]
FILE_KEY_COLUMN = "freq,projection,sex,age,unit,geo\\TIME_PERIOD"

# Projection codes and their labels.
PROJECTION_LABELS = {
    "BSL": "Baseline projections",
    "LFRT": "Sensitivity test: lower fertility",
    "LMRT": "Sensitivity test: lower mortality",
    "HMIGR": "Sensitivity test: higher migration",
    "LMIGR": "Sensitivity test: lower migration",
    "NMIGR": "Sensitivity test: no migration",
}

# Areas that are aggregates of countries, and the code of a sex total.
AGGREGATE_AREAS = ["EA20", "EU27_2020"]
SEX_TOTAL = "T"
AGE_TOTAL = "TOTAL"

# The years the headline report sums.
HEADLINE_YEARS = ["2022", "2023", "2025", "2030", "2035", "2040", "2045", "2050"]

BASELINE = PROJECTION_LABELS["BSL"]

_YEAR_NAME = re.compile(r"^\s*y?(\d{4})\s*$")


def _year_of(column: str) -> str | None:
    m = _YEAR_NAME.match(column)
    return m.group(1) if m else None


def raw_projection(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "population_projection")


def clean_population(raw: DataFrame, key_column: str = "series_key") -> DataFrame:
    """Typed table ``projection, sex, geo, <year>...`` from the all-text scan.

    Splits the packed key, keeps projection, sex and geo (recoded projection
    labels; unknown codes pass through), drops aggregate areas and sex totals
    (a NULL area or sex is dropped too), names year columns by their four digits
    and casts them to int, so that ``": "`` and flagged cells become NULL.
    Age bands and age totals both stay: the file holds both, and the reports
    add them together by design.
    """
    df = shaping.strip_column_names(raw)
    df = shaping.split_to_columns(df, key_column.strip(), KEY_PARTS)
    df = shaping.drop_columns(df, ["freq", "age", "unit"])
    df = shaping.reorder_columns(df, ["projection", "sex", "geo"])
    df = df.withColumn("projection", shaping.recode_values(F.col("projection"), PROJECTION_LABELS))
    df = df.filter(~F.col("geo").isin(AGGREGATE_AREAS))
    df = df.filter(F.col("sex") != SEX_TOTAL)
    df = shaping.rename_columns(df, {c: _year_of(c) for c in df.columns if _year_of(c) and _year_of(c) != c})
    return shaping.cast_year_columns(df, "int")


def population_clean(spark: SparkSession, base: str) -> DataFrame:
    return clean_population(raw_projection(spark, base))


def save_population(clean: DataFrame, lh: Lakehouse) -> DataFrame:
    """Save the clean table as the new table ``Population``; the write fails if
    the table already exists."""
    clean.write.mode("errorifexists").format("parquet").option("path", lh.path("Population")).saveAsTable(
        lh.name("Population")
    )
    return lh.read("Population")


def population_file_load(spark: SparkSession, path: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Read the tab-separated projection file at ``path`` (header, all text),
    clean it and save it as table ``Population``."""
    lh = lakehouse or job_lakehouse(spark, "population_clean_load")
    return save_population(clean_population(read_tsv(spark, path), key_column=FILE_KEY_COLUMN), lh)


def population_clean_load(spark: SparkSession, base: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Clean the landed projection table and save it as table ``Population``."""
    lh = lakehouse or job_lakehouse(spark, "population_clean_load")
    return save_population(population_clean(spark, base), lh)


def _sum_years(df: DataFrame, keys: list[str], years: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(F.col(f"`{y}`")).cast("bigint").alias(y) for y in years])


def _long(df: DataFrame, keys: list[str], years: list[str], value: str, value_type: str) -> DataFrame:
    out = shaping.unpivot_columns(df, keys, years, "year", value)
    return out.select(*keys, F.col("year").cast("int").alias("year"), F.col(value).cast(value_type).alias(value))


def population_year_sums(spark: SparkSession, base: str) -> DataFrame:
    """Sums of the headline years per scenario, sex and area."""
    return _sum_years(population_clean(spark, base), ["projection", "sex", "geo"], HEADLINE_YEARS)


def population_baseline_trend(spark: SparkSession, base: str, geo: str = "BE", projection: str = BASELINE) -> DataFrame:
    """One area's headline-year series under one scenario, summed over sexes and
    age rows (bands and totals alike); empty when no row matches. The chain:
    year sums per scenario, sex and area; re-summed over every numeric column per
    scenario; first row of the sorted result; turned into (year, population) rows."""
    clean = population_clean(spark, base).filter((F.col("geo") == geo) & (F.col("projection") == projection))
    by_sex = _sum_years(clean, ["projection", "sex", "geo"], HEADLINE_YEARS)
    per_projection = shaping.first_row(shaping.sum_numeric_columns(by_sex, ["projection"]), ["projection"])
    return _long(per_projection, ["projection"], HEADLINE_YEARS, "population", "bigint").select("year", "population")


def population_long(spark: SparkSession, base: str) -> DataFrame:
    """One row per clean row and year column, NULL cells included."""
    clean = population_clean(spark, base)
    return _long(clean, ["projection", "sex", "geo"], shaping.year_columns(clean), "population", "int")


def population_trend_all(spark: SparkSession, base: str) -> DataFrame:
    """Population per scenario, area and year, summed over sexes and ages."""
    clean = population_clean(spark, base)
    years = shaping.year_columns(clean)
    return _long(_sum_years(clean, ["projection", "geo"], years), ["projection", "geo"], years, "population", "bigint")


def population_scenario_gap(spark: SparkSession, base: str) -> DataFrame:
    """Each non-baseline scenario minus the baseline, per area and year."""
    trend = population_trend_all(spark, base)
    base_rows = trend.filter(F.col("projection") == BASELINE).select(
        "geo", "year", F.col("population").alias("baseline")
    )
    return (
        trend.filter(~F.col("projection").eqNullSafe(F.lit(BASELINE)))
        .join(base_rows, ["geo", "year"])
        .select("projection", "geo", "year", (F.col("population") - F.col("baseline")).alias("gap"))
    )


def population_growth_by_geo(spark: SparkSession, base: str, start: int = 2022, end: int = 2050) -> DataFrame:
    """Baseline change from ``start`` to ``end`` per area, absolute and in percent."""
    trend = population_trend_all(spark, base).filter(F.col("projection") == BASELINE)
    wide = trend.groupBy("geo").agg(
        F.max(F.when(F.col("year") == start, F.col("population"))).alias("pop_2022"),
        F.max(F.when(F.col("year") == end, F.col("population"))).alias("pop_2050"),
    )
    change = F.col("pop_2050") - F.col("pop_2022")
    return wide.select(
        "geo",
        "pop_2022",
        "pop_2050",
        change.alias("change"),
        F.when(F.col("pop_2022") != 0, F.lit(100.0) * change / F.col("pop_2022")).alias("change_pct"),
    )


def population_linear_trend(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line ``population = intercept + slope * year`` per scenario and
    area over its non-NULL years, with the coefficient of determination (NULL when
    every population is equal). Spark's ``regr_*`` aggregates are merged across
    tasks like any partial aggregate."""
    trend = population_trend_all(spark, base).filter(F.col("population").isNotNull())
    y = F.col("population").cast("double")
    x = F.col("year").cast("double")
    fit = trend.groupBy("projection", "geo").agg(
        F.regr_count(y, x).alias("points"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
        F.min("population").alias("lo"),
        F.max("population").alias("hi"),
    )
    return fit.filter(F.col("points") >= 2).select(
        "projection",
        "geo",
        F.col("points").cast("bigint").alias("points"),
        "slope",
        "intercept",
        F.when(F.col("lo") != F.col("hi"), F.col("r2")).alias("r2"),
    )


def population_cell_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per year column of the raw file: cells that are plain counts, missing (``:``),
    flagged (count, spaces, letters) or anything else. Each row is turned into
    one (year, cell) row per year column inside its task, and the counts are a
    79-group aggregate combined map-side."""
    raw = raw_projection(spark, base)
    years = [(c, _year_of(c)) for c in raw.columns if _year_of(c)]
    cells = raw.select(
        F.inline(F.array(*[F.struct(F.lit(int(y)).alias("year"), F.trim(F.col(f"`{c}`")).alias("v")) for c, y in years]))
    )
    plain = F.col("v").rlike(r"^[0-9]+$")
    missing = F.col("v") == ":"
    flagged = F.col("v").rlike(r"^[0-9]+ +[A-Za-z]+$")
    counts = cells.groupBy("year").agg(
        F.count_if(plain).alias("plain"),
        F.count_if(missing).alias("missing"),
        F.count_if(flagged).alias("flagged"),
        F.count(F.lit(1)).alias("rows"),
    )
    other = F.col("rows") - F.col("plain") - F.col("missing") - F.col("flagged")
    return counts.select("year", "plain", "missing", "flagged", other.alias("other"))


def population_age_structure(spark: SparkSession, base: str) -> DataFrame:
    """Population per age, sex, area, scenario and year. Age totals are left out, so that sums over ages count
    everyone once; repeated rows of the file count once too."""
    df = shaping.split_to_columns(raw_projection(spark, base).distinct(), "series_key", KEY_PARTS)
    df = df.filter(F.col("geo").isNotNull() & (F.col("age") != AGE_TOTAL) & (F.col("sex") != SEX_TOTAL) & ~F.col("geo").isin(AGGREGATE_AREAS))
    df = df.withColumn("projection", shaping.recode_values(F.col("projection"), PROJECTION_LABELS))
    df = shaping.rename_columns(df, {c: _year_of(c) for c in df.columns if _year_of(c) and _year_of(c) != c})
    years, keys = shaping.year_columns(df), ["projection", "sex", "geo", "age"]
    return _long(_sum_years(shaping.cast_year_columns(df, "int"), keys, years), keys, years, "population", "bigint")

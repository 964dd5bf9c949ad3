"""Approximate summaries: one aggregation pass with mergeable sketches instead
of a shuffle-and-sort of the whole fact, each within a stated error.

* distinct debtors per debt type - HyperLogLog++ (``approx_count_distinct``),
  with an exact distinct count only for the types whose estimate is small, so
  small true values come out exact;
* balance quantiles per family - the Greenwald-Khanna style
  ``percentile_approx`` sketch, rank error 1/accuracy;
* Lorenz curve per family - thresholds from the same sketch, then exact
  conditional sums below them in a second aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.plans.reports import CURVE_POINTS, family_rows
from arrears.plans.warehouse import Warehouse
from arrears.schemas import TAX_FAMILIES

QUANTILES = [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]
# percentile_approx accuracy: rank error at most n / ACCURACY.
ACCURACY = 10_000
# Estimates below this are replaced by an exact distinct count.
EXACT_BELOW = 1_000


def approx_distinct_debtors_by_type(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct debtors per debt type present in the fact (0 when none).

    One pass of HyperLogLog++ over the links gives every type's estimate.  Types
    whose estimate is small get an exact count instead: only the fact rows of
    those types are joined back to the bridge (a semi-join on a list bounded by
    the debt-type code list), and their distinct debtor pairs are few by
    definition.
    """
    fact_types = wh.fact.select(F.col("num_cda").alias("fk_cda"), F.col("fk_natureza").alias("id_natureza"))
    types = fact_types.select("id_natureza").distinct()
    links = wh.bridge_pairs.join(fact_types, "fk_cda")
    estimates = links.groupBy("id_natureza").agg(F.approx_count_distinct("fk_devedor", rsd).alias("est"))
    small = estimates.where(F.col("est") < F.lit(EXACT_BELOW)).select("id_natureza")
    small_certs = fact_types.join(F.broadcast(small), "id_natureza", "left_semi")
    exact = (wh.bridge_pairs.join(small_certs, "fk_cda")
             .select("id_natureza", "fk_devedor").distinct()
             .groupBy("id_natureza").agg(F.count(F.lit(1)).alias("exact")))
    out = types.join(estimates, "id_natureza", "left").join(exact, "id_natureza", "left")
    return out.select(
        "id_natureza",
        F.coalesce(F.col("exact"), F.col("est"), F.lit(0)).cast("double").alias("debtors"),
    )


def approx_balance_quantiles_by_family(wh: Warehouse, quantiles: list[float] = QUANTILES) -> DataFrame:
    rows = family_rows(wh).withColumn("x", F.col("valor_saldo").cast("double"))
    sketch = rows.groupBy("family").agg(
        F.percentile_approx("x", F.array(*[F.lit(q) for q in quantiles]), ACCURACY).alias("vals")
    )
    return sketch.select(
        "family",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("vals").alias("balance")))
        .alias("z"),
    ).select("family", F.col("z.q").alias("q"), F.col("z.balance").alias("balance"))


def _rows_below(n, p):
    """Rows in buckets 1..p of an equal-count split of n rows into 100 buckets."""
    q = F.floor(n / F.lit(100))
    m = n - q * F.lit(100)
    return F.when(F.lit(p) <= m, F.lit(p) * (q + F.lit(1))).otherwise(m * (q + F.lit(1)) + (F.lit(p) - m) * q)


def approx_cumulative_balance_curve(wh: Warehouse) -> DataFrame:
    """Lorenz curve from sketched thresholds: two aggregation passes, no sort.

    For point p the exact curve sums the k(p) smallest balances.  With t the
    sketched k(p)-th value, the sum is taken as sum(x < t) + (k(p) - count(x < t)) * t,
    which is exact when t is exact and otherwise off by a few values near t.
    """
    rows = family_rows(wh).withColumn("x", F.col("valor_saldo").cast("double"))
    fractions = [p / 100.0 for p in CURVE_POINTS]
    first = rows.groupBy("family").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("valor_saldo").alias("total"),
        F.percentile_approx("x", F.array(*[F.lit(f) for f in fractions]), ACCURACY).alias("t"),
    )
    # One row per family (at most five): broadcast by construction.
    thresholds = first.select("family", "n", "total", *[F.col("t")[i].alias(f"t{p}") for i, p in enumerate(CURVE_POINTS)])
    joined = rows.join(F.broadcast(thresholds), "family")
    aggs = []
    for p in CURVE_POINTS:
        below = F.col("x") < F.col(f"t{p}")
        aggs.append(F.sum(F.when(below, F.col("x")).otherwise(F.lit(0.0))).alias(f"s{p}"))
        aggs.append(F.count_if(below).alias(f"c{p}"))
    second = joined.groupBy("family", "n", "total", *[f"t{p}" for p in CURVE_POINTS]).agg(*aggs)
    points = second.select("family", "n", "total", F.explode(F.array(*[
        F.struct(
            F.lit(p).alias("p"),
            (F.col(f"s{p}") + (_rows_below(F.col("n"), p) - F.col(f"c{p}")) * F.col(f"t{p}")).alias("partial"),
        ) for p in CURVE_POINTS
    ])).alias("z"))
    share = F.when(F.col("z.p") == F.lit(100), F.lit(100.0)).otherwise(
        F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("z.partial") * F.lit(100.0) / F.col("total").cast("double")))
    )
    curve = points.where((F.col("total") > F.lit(0)) & (F.col("z.p") <= F.col("n"))).select(
        "family", F.col("z.p").alias("Percentual"), share.alias("share")
    )
    # Keep each family's curve non-decreasing (at most 21 points per family).
    w = Window.partitionBy("family").orderBy("Percentual").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    monotone = curve.withColumn("share", F.max("share").over(w))
    pivoted = monotone.groupBy("Percentual").pivot("family", TAX_FAMILIES).agg(F.first("share"))
    return pivoted.select(
        F.col("Percentual").cast("int"), *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in TAX_FAMILIES]
    )

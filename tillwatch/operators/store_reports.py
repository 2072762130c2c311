"""Reports per store over all sale lines: money lost, and warning signs that go together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.features import LINE_KEY, distinct_lines, month_of, with_line_flags
from tillwatch.settings import DEFAULT, RiskSettings

AMOUNTS = ["line_count", "sales_value", "discount_value", "refund_value", "no_receipt_value", "void_value"]
SIGNS = ("cash", "costly", "high_discount", "late_night", "no_receipt", "override", "refund", "void")


def store_loss_report(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales, discounts, refunds and voids per month: of each store, each region and the whole chain.

    Lines are summed per store first; regions and the chain are sums of those few rows. A null store
    or region is a group of its own.
    """
    refund, void = (F.coalesce(c, F.lit(0)) == 1 for c in ("refund_flag", "void_flag"))
    value = lambda column, condition: F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0.0))
    columns = [*LINE_KEY, "store_id", "transaction_timestamp", "final_price", "discount_amount", "refund_flag", "void_flag", "receipt_provided", "refund_amount"]
    dated = distinct_lines(lines.where(F.col("transaction_timestamp").isNotNull()).select(*columns))
    totals = dated.groupBy("store_id", month_of().alias("year_month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        value("final_price", ~refund & ~void).alias("sales_value"),
        value("discount_amount", ~refund & ~void).alias("discount_value"),
        value("refund_amount", refund).alias("refund_value"),
        value("refund_amount", refund & (F.col("receipt_provided") == 0)).alias("no_receipt_value"),
        value("final_price", void).alias("void_value"),
    )
    placed = totals.join(stores.select("store_id", "region"), "store_id", "left")
    none = {"store": [], "region": ["store_id"], "chain": ["store_id", "region"]}
    levels = F.explode(F.array(*map(F.lit, none))).alias("level")
    wiped = lambda c: F.when(~F.col("level").isin(*[k for k, gone in none.items() if c in gone]), F.col(c)).alias(c)
    by_level = placed.select("*", levels).select("level", wiped("region"), wiped("store_id"), "year_month", *AMOUNTS)
    return by_level.groupBy("level", "region", "store_id", "year_month").agg(*[F.sum(c).alias(c) for c in AMOUNTS])


def store_flag_combinations(lines: DataFrame, settings: RiskSettings = DEFAULT, least_share: float = 0.001) -> DataFrame:
    """Sets of two or more warning signs that ``least_share`` of a store's lines carry together, with their lift.

    The lift is how many times more lines carry them all than if signs fell on lines by chance. Lines
    are counted per store and exact set of signs first, at most 256 rows a store, and only those
    counts are spread over the smaller sets in them.
    """
    columns = [*LINE_KEY, "store_id", "transaction_timestamp", "payment_type", "item_price", "quantity", "discount_amount", "refund_flag", "void_flag", "override_flag", "receipt_provided"]
    flagged = with_line_flags(lines.where(F.col("store_id").isNotNull()).select(*columns), settings)
    holds = {
        "cash": F.col("is_cash") == 1,
        "costly": F.col("item_price") > settings.high_value_price,
        "high_discount": F.col("discount_pct") > settings.high_discount_share,
        "late_night": F.col("is_late_night") == 1,
        "no_receipt": F.col("receipt_provided") == 0,
        "override": F.col("override_flag") == 1,
        "refund": F.col("refund_flag") == 1,
        "void": F.col("void_flag") == 1,
    }
    mask = reduce(lambda a, b: a + b, [F.when(holds[s], F.lit(1 << i)).otherwise(F.lit(0)) for i, s in enumerate(SIGNS)])
    exact = distinct_lines(flagged.select(*LINE_KEY, "store_id", mask.alias("carried"))).groupBy("store_id", "carried").agg(F.count(F.lit(1)).alias("n"))
    sets = F.explode(F.filter(F.sequence(F.lit(0), F.col("carried")), lambda s: s.bitwiseAND(F.col("carried")) == s)).alias("subset")
    counts = exact.select("store_id", "n", sets).groupBy("store_id", "subset").agg(F.sum("n").alias("line_count"))
    whole = counts.where("subset = 0").select("store_id", F.col("line_count").alias("lines"))
    single = F.map_from_entries(F.collect_list(F.struct("subset", "line_count")))
    shares = counts.where(F.bit_count("subset") == 1).groupBy("store_id").agg(single.alias("single"))
    several = counts.where(F.bit_count("subset") > 1).join(whole, "store_id").join(shares, "store_id").where(F.col("line_count") / F.col("lines") >= least_share)
    within = F.filter(F.array(*[F.lit(1 << i) for i in range(len(SIGNS))]), lambda s: s.bitwiseAND(F.col("subset")) == s)
    expected = F.aggregate(within, F.col("lines").cast("double"), lambda e, s: e * F.element_at("single", s) / F.col("lines"))
    names = F.transform(within, lambda s: F.element_at(F.array(*map(F.lit, SIGNS)), (F.log2(s) + 1).cast("int")))
    return several.select("store_id", F.array_join(names, "+").alias("signs"), "line_count", (F.col("line_count") / expected).alias("lift"))

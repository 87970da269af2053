"""Product sales rankings, ABC classification and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, greatest, lit, when

from shopstrata.functions.clock import day_of, month_of
from shopstrata.functions.events import is_purchase, is_sale, is_valid
from shopstrata.functions.money import from_cents, total_cents, total_money
from shopstrata.operators.pairs import find_frequent_pairs
from shopstrata.operators.ranking import with_running_totals, top_n_per_group
from shopstrata.plans.gold import purchases
from shopstrata.session import materialize

# Maximum cumulative revenue share for each class.
_CLASS_A_SHARE = 0.8
_CLASS_B_SHARE = 0.95


def best_sellers(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue per month and category; lowest ID wins ties."""
    group_keys = ("sale_month", "category")
    sales = (
        purchases(silver)
        .dropna(subset=["product_id"])
        .groupBy(month_of("event_time").alias("sale_month"), "category", "product_id")
        .agg(
            F.min("name").alias("name"),
            total_money("amount").alias("revenue"),
            F.count("*").alias("orders"),
            count_distinct("user_id").alias("unique_buyers"),
        )
    )
    ranked = top_n_per_group(
        sales, group_keys, [desc("revenue"), "product_id"], count, "sales_rank"
    )
    return ranked.select(
        *group_keys,
        "sales_rank",
        "product_id",
        "name",
        "revenue",
        "orders",
        "unique_buyers"
    )


def revenue_classes(events: DataFrame, products: DataFrame) -> DataFrame:
    """Rank every listed or sold product by revenue and classify it as A, B, C or ``unsold``.

    Class A covers the first 80% of total positive revenue and class B the next 15%.
    """
    sales = (
        events.filter(is_sale())
        .select("product_id", "event_id", "amount")
        .unionByName(products.select("product_id"), allowMissingColumns=True)
        .dropna(subset=["product_id"])
        .groupBy("product_id")
        .agg(F.count("event_id").alias("orders"), total_cents("amount").alias("cents"))
    )
    cents = col("cents")
    ranked = with_running_totals(
        sales,
        [],
        [cents.desc(), "product_id"],
        rank=lit(1),
        gain=greatest(cents, lit(0)),
    )

    cumulative_share = when(cents > 0, col("gain_so_far") / col("gain_in_all"))
    revenue_class = (
        when(cumulative_share <= _CLASS_A_SHARE, "A")
        .when(cumulative_share <= _CLASS_B_SHARE, "B")
        .when(col("orders") == 0, "unsold")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "orders",
        from_cents(cents).alias("revenue"),
        col("rank_so_far").alias("sales_rank"),
        cumulative_share.alias("cumulative_share"),
        revenue_class.alias("revenue_class"),
    )


def bought_together(events: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their confidence and lift.

    A basket is the set of products that one user bought on one day. Basket size is not capped.
    """
    basket_keys = ["user_id", "sale_date"]
    basket_items = materialize(
        events.filter(is_valid("user_id", "product_id") & is_purchase())
        .select("user_id", day_of("event_time").alias("sale_date"), "product_id")
        .distinct()
    )
    total_baskets = basket_items.agg(count_distinct(*basket_keys)).scalar()
    count_ab = col("pair_baskets")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    return find_frequent_pairs(basket_items, basket_keys, "product_id").select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        count_ab,
        count_a,
        count_b,
        (count_ab / count_a).alias("confidence_ab"),
        (count_ab / count_b).alias("confidence_ba"),
        (
            count_ab.cast("double") * total_baskets / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )

"""Product recommendations based on each account's category affinity and product popularity.

An account's next product is modelled as a draw from a mixture of all accounts' purchases and the
categories of its own purchases. The mixture weight is learnt from the data, so if categories are
uninformative, the recommendations are simply the best sellers that the account has not bought.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.models.common import crowd_weight, in_last_days
from tillstream.operators.keyed import top_n_per_key
from tillstream.operators.lookup import LookupTable
from tillstream.operators.messages import account_sales
from tillstream.operators.ordered import (
    running_sum,
    with_position,
    with_running_aggregates,
)
from tillstream.storage import materialize

# Wildcard category containing every product. Real category names contain only letters.
_ALL_CATEGORIES = "*"


def _product_category(product_id_col: str) -> Column:
    """Extract the leading letters of a product id, such as ``HOM`` from ``HOM-555-``."""
    return F.regexp_extract(product_id_col, r"\A\p{L}*", 0)


def recommend(
    messages: DataFrame, offers: int = 10, held_out_days: int = 3
) -> DataFrame:
    """Return each account's top ``offers`` products by score, excluding those it has bought.

    Sales in the last ``held_out_days`` are excluded from training. The ranking is exact without
    scoring every product for every account: if an account bought k products in a category, its
    best remaining candidates there are among the category's top ``offers`` + k.
    """
    sales = account_sales(messages, ["product_id"]).dropna(subset="product_id")
    train_df = sales.filter(~in_last_days(messages, "msg_timestamp", held_out_days))
    purchases = materialize(train_df.select("username", "product_id").distinct())
    categories = F.explode(
        F.array(F.lit(_ALL_CATEGORIES), _product_category("product_id"))
    )
    category_purchases = purchases.withColumn("shelf", categories)

    category_counts = materialize(
        category_purchases.groupBy("username", "shelf").count()
    )
    is_real_category = F.col("shelf") != _ALL_CATEGORIES
    prior_weight = crowd_weight(
        category_counts.filter(is_real_category), "username", "shelf"
    ).first()[0]
    rank_range = F.sequence(F.lit(1).cast("long"), F.col("count") + offers)
    candidate_ranks = category_counts.withColumn("place", F.explode(rank_range))
    candidates = LookupTable(
        _rank_best_sellers(category_purchases), ["shelf", "place"]
    ).attach(candidate_ranks)

    affinity = F.when(
        is_real_category, F.col("count") / prior_weight * F.col("shelf_share")
    ).otherwise(0)
    scored = candidates.dropna(subset="product_id").select(
        "username", "product_id", (F.col("overall_share") + affinity).alias("score")
    )
    unpurchased = (
        scored.unionByName(purchases, allowMissingColumns=True)
        .groupBy("username", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.col("score").isNull()).alias("owned"),
        )
        .filter(~F.col("owned"))
    )
    order_by = [F.desc("score"), "product_id"]
    recommendations = top_n_per_key(
        unpurchased, ["username"], order_by, offers, "offer_rank"
    )
    return recommendations.select("username", "offer_rank", "product_id", "score")


def _rank_best_sellers(category_purchases: DataFrame) -> DataFrame:
    """Rank products per category (as ``place``), with their share of category and total purchases."""
    products = category_purchases.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers")
    )
    products = with_position(
        products, ["shelf", F.desc("buyers"), "product_id"], "position"
    )
    category_totals = LookupTable(
        products.groupBy("shelf").agg(F.sum("buyers").alias("size")), ["shelf"]
    )
    total_purchases = category_totals.table.agg(F.max("size")).scalar()
    ranked = with_running_aggregates(
        products, ["shelf"], "position", place=running_sum(F.lit(1))
    )
    return category_totals.attach(ranked).select(
        "shelf",
        "place",
        "product_id",
        (F.col("buyers") / F.col("size")).alias("shelf_share"),
        (F.col("buyers") / total_purchases).alias("overall_share"),
    )

"""Market basket analysis: frequent itemsets and association rules over each account's purchases.

Itemsets are extended level by level, as in Zaki's Eclat: an account with two frequent itemsets that
differ only in their last product counts towards the support of their union. MLlib's FP-growth is
not used because it overflows the stack on the basket of a shared account that buys every product.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.messages import account_sales
from tillstream.storage import ScratchSpace, materialize_as_table

# An itemset is sorted in ascending order and stored as a prefix plus its last product.
_ITEMSET_COLUMNS = ["prefix", "product_id"]


def mine_association_rules(
    messages: DataFrame, min_buyers: int = 3, support_divisor: int = 500
) -> DataFrame:
    """Return one rule per product of each frequent itemset with two or more products.

    ``product_id`` is the consequent and ``bought_with``, the rest of the itemset, the antecedent.
    An itemset is frequent if at least ``min_buyers`` accounts, and at least ``1 / support_divisor``
    of all accounts, have bought all of its products at any time. ``confidence`` is the fraction of
    the antecedent's buyers who also bought the product, and ``lift`` is the confidence divided by
    the fraction of all accounts that bought it.
    """
    with ScratchSpace(messages.sparkSession) as scratch:
        purchases = account_sales(messages, ["product_id"]).select(
            "username", "product_id"
        )
        purchases = scratch.table(purchases.dropna().distinct())
        num_accounts = purchases.select("username").distinct().count()
        min_support = max(min_buyers, -(-num_accounts // support_divisor))
        itemsets = materialize_as_table(
            _find_frequent_itemsets(purchases, min_support, scratch)
        )

    itemset_size = F.size("products")
    buyer_count = F.col("buyer_count")
    item_counts = itemsets.filter(itemset_size == 1).select(
        F.col("products")[0], buyer_count
    )
    confidence = buyer_count / F.col("buyers_of_rest")
    return (
        itemsets.withColumn("product_id", F.explode("products"))
        .withColumn("bought_with", F.array_remove("products", F.col("product_id")))
        .join(itemsets.toDF("bought_with", "buyers_of_rest"), "bought_with")
        .join(item_counts.toDF("product_id", "buyers_of_product"), "product_id")
        .select(
            "bought_with",
            "product_id",
            buyer_count,
            confidence.alias("confidence"),
            (confidence * num_accounts / F.col("buyers_of_product")).alias("lift"),
        )
    )


def _find_frequent_itemsets(
    purchases: DataFrame, min_support: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``products`` and ``buyer_count`` for itemsets with at least ``min_support`` buyers."""
    products = F.array_append("prefix", F.col("product_id"))
    candidates = purchases.withColumn("prefix", F.array().cast("array<string>"))
    levels = []
    while True:
        levels.append(
            scratch.table(
                candidates.groupBy(_ITEMSET_COLUMNS)
                .count()
                .filter(F.col("count") >= min_support)
            )
        )
        if levels[-1].isEmpty():
            itemsets = reduce(DataFrame.union, levels)
            return itemsets.select(
                products.alias("products"), F.col("count").alias("buyer_count")
            )

        extensions = F.slice("ends", F.col("place") + 2, F.size("ends")).alias("later")
        prefixes = (
            candidates.join(levels[-1], _ITEMSET_COLUMNS, "left_semi")
            .groupBy("username", "prefix")
            .agg(F.sort_array(F.collect_list("product_id")).alias("ends"))
            .select("*", F.posexplode("ends").alias("place", "product_id"))
            .select("username", products.alias("prefix"), extensions)
            .filter(F.size("later") > 0)
        )
        # Repartition before the explode to spread a large basket's prefixes and avoid skew.
        prefixes = scratch.table(prefixes.repartition("username", "prefix"))
        candidates = prefixes.select(
            "username", "prefix", F.explode("later").alias("product_id")
        )

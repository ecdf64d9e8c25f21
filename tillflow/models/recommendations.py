"""New products for every user, from the categories they favour and what is popular there.

A product's score is proportional to the chance that a user picks it next. The user browses either a
category, weighted by their own past, or the whole shop; on that shelf they pick by popularity.
Every shelf has one order for all users, so the best new products lie among the first
``seen + size`` of the user's shelves. Scoring only those is exact and takes linear work.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    when,
)

from tillflow.analytics.directories import get_most_frequent_categories
from tillflow.events import SHOP_TYPES, funnel_step, has_product, is_type
from tillflow.models.figures import save_metrics
from tillflow.operators.joins import lookup_join
from tillflow.operators.rows import repeat_rows, stacked, top_n_rows
from tillflow.operators.running import running_totals
from tillflow.storage.plain import PlainTable
from tillflow.storage.scratch import materialize_as_parquet, materialize

# The whole shop is the null shelf. It weighs as much as this many views of the user's own.
SHOP_WEIGHT = 2.0


def recommend(
    events: DataFrame, split: datetime, path: str, size: int = 5
) -> DataFrame:
    """Recommend from the interactions before ``split`` and store the table at ``path``.

    Also saves how many users later took up a recommendation, and how many would have taken up one
    of their most popular new products.
    """
    interactions = events.where(is_type(*SHOP_TYPES) & has_product())
    earlier = col("event_ts") < split
    candidates = materialize(_generate_candidates(interactions.where(earlier), size))

    def best_by(measure: str) -> DataFrame:
        return top_n_rows(
            candidates, [desc(measure), asc("product_id")], size, per=["user_id"]
        )

    table = PlainTable(events.sparkSession, f"{path}/recommendations")
    table.replace(best_by("score").select("user_id", "place", "product_id", "score"))
    lists = {"model_hits": table.read(), "baseline_hits": best_by("users")}
    hits = _count_hits(lists, interactions.where(~earlier))
    save_metrics(events.sparkSession, path, hits)
    return table.read()


def _generate_candidates(interactions: DataFrame, size: int) -> DataFrame:
    """The new products that can be among a user's best, with ``score`` and number of ``users``."""
    seen = materialize(
        interactions.groupBy("user_id", "product_id").agg(
            F.max(funnel_step()).alias("interest")
        )
    )
    shelves = materialize_as_parquet(_rank_by_popularity(interactions, seen))
    tastes = (
        lookup_join(seen, shelves, ["product_id"])
        .groupBy("user_id", "shelf", "shelf_size")
        .agg(count("*").alias("seen"), F.sum("interest").alias("interest"))
        .withColumn("depth", least(col("seen") + size, "shelf_size"))
    )
    places = repeat_rows(tastes.drop("seen", "shelf_size"), "depth", index="position")
    offers = lookup_join(places, shelves, ["shelf", "position"])
    is_shop = col("shelf").isNull()
    appeal = col("shop_share") * SHOP_WEIGHT + when(is_shop, 0.0).otherwise(
        col("interest") * col("shelf_share")
    )
    new = (
        offers.select("user_id", "product_id", "users", appeal.alias("score"))
        .unionByName(seen, allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(*(F.max(name).alias(name) for name in ("users", "score", "interest")))
    )
    return new.where(col("interest").isNull()).drop("interest")


def _rank_by_popularity(interactions: DataFrame, seen: DataFrame) -> DataFrame:
    """Each product's ``position`` by popularity, in its usual category and in the whole shop."""
    popularity = seen.groupBy("product_id").agg(count("*").alias("users"))
    stocked = popularity.join(
        get_most_frequent_categories(interactions), "product_id"
    ).select(
        "product_id",
        "users",
        lit(1).alias("products"),
        explode(array("category", lit(None))).alias("shelf"),
    )
    order = [desc("users"), asc("product_id")]
    return running_totals(
        stocked, order, per=["shelf"], sums=["products", "users"]
    ).select(
        "shelf",
        col("products_before").alias("position"),
        col("products_total").alias("shelf_size"),
        "product_id",
        "users",
        (col("users") / col("users_total")).alias("shelf_share"),
        (col("users") / seen.count()).alias("shop_share"),
    )


def _count_hits(lists: dict[str, DataFrame], later: DataFrame) -> dict[str, int]:
    """Per list of recommendations, the users who later interact with one of theirs."""
    pair = ["user_id", "product_id"]
    offered = stacked(
        {name: rows.select(*pair) for name, rows in lists.items()}, "list"
    )
    taken = offered.join(later.select(*pair).distinct(), pair, "left_semi")
    counts = taken.groupBy("list").agg(count_distinct("user_id")).collect()
    return dict.fromkeys(lists, 0) | dict(counts)

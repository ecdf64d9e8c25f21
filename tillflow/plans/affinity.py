"""Product affinity queries over the event history: baskets, audiences and browsing paths."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics import affinity, browsing
from tillflow.plans import sql
from tillflow.sources.tables import read_history

_BASKETS = f"""{sql.HISTORY},
items AS (
    SELECT DISTINCT (user_id, event_ts::DATE) AS basket, product_id
    FROM history WHERE event_type = 'purchase' AND product_id IS NOT NULL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS size FROM items),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, a.size AS size_a,
           b.size AS size_b, count(*) AS baskets
    FROM sized a JOIN sized b ON a.basket = b.basket AND a.product_id < b.product_id
    GROUP BY ALL HAVING baskets >= 2
)"""
_ALL_BASKETS = "(SELECT count(DISTINCT basket) FROM items)"


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-sell candidates: product pairs in two or more baskets, with confidence and lift.

    A basket is one user's purchases on one day. Lift above 1 means co-occurrence beyond chance.
    """
    return affinity.find_co_purchased_pairs(read_history(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {_BASKETS}
SELECT product_a, product_b, baskets, baskets / size_a AS confidence_a,
       baskets / size_b AS confidence_b, baskets * {_ALL_BASKETS} / (size_a * size_b) AS lift
FROM pairs"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: frequent itemsets of two to four products.

    An itemset must appear in at least two baskets and have at least 0.1% support.
    ``product_ids`` lists its products in ascending order.
    """
    return affinity.find_frequent_itemsets(read_history(spark, data_dir))


FREQUENT_PRODUCT_SETS_SQL = f"""WITH RECURSIVE {_BASKETS},
found(basket, members) AS (
    SELECT basket, [product_id] FROM items
    UNION ALL
    SELECT found.basket, list_append(members, product_id) AS grown
    FROM found JOIN items ON found.basket = items.basket AND product_id > members[-1]
    WHERE len(members) < 4
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(2, {_ALL_BASKETS} / 1000)
)
SELECT array_to_string(members, ',') AS product_ids, len(members)::INT AS set_size,
       count(*) AS baskets, count(*) / {_ALL_BASKETS} AS support
FROM found WHERE len(members) > 1 GROUP BY members"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster co-purchased products into families, each identified by its lowest product ID.

    Two products are linked if they share two or more baskets with a Jaccard similarity of at least
    0.1. Families are the connected components, so an unlinked product forms its own family.
    """
    return affinity.cluster_product_families(read_history(spark, data_dir))


PRODUCT_FAMILIES_SQL = f"""WITH RECURSIVE {_BASKETS},
strong AS (FROM pairs WHERE baskets * 10 >= size_a + size_b - baskets),
links(a, b) AS (
    SELECT product_a, product_b FROM strong UNION ALL SELECT product_b, product_a FROM strong
),
reached(product_id, member) AS (
    SELECT product_id, product_id FROM items
    UNION SELECT product_id, b FROM reached JOIN links ON a = member
)
SELECT product_id, min(member) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE a = product_id) AS links
FROM reached GROUP BY product_id"""


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find substitutes: product pairs whose viewer sets have a Jaccard similarity of at least 0.2.

    Products with fewer than five viewers are excluded. Every qualifying pair is returned.
    """
    return affinity.find_similar_audiences(read_history(spark, data_dir))


SIMILAR_PRODUCTS_SQL = f"""WITH {sql.HISTORY},
audiences AS (
    SELECT user_id, product_id, count(*) OVER (PARTITION BY product_id) AS size
    FROM history WHERE event_type = 'page_view' AND product_id IS NOT NULL
    GROUP BY user_id, product_id QUALIFY size >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_viewers,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY 1, 2, a.size, b.size HAVING 6 * count(*) >= a.size + b.size"""


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product PageRank, where an edge is one view following another within 30 minutes.

    Products that users navigate to rank higher than those that are only landing pages.
    """
    return browsing.compute_product_pagerank(read_history(spark, data_dir))


def category_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a view or add-to-cart in each category leads to a purchase.

    The purchase may occur any number of steps later and be for any product.
    """
    return browsing.compute_purchase_probabilities(read_history(spark, data_dir))

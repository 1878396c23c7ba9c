"""Products to offer each customer, learned from customers with the same favourite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import LookupTable
from tallyworks.operators.keyed import count_by_key
from tallyworks.operators.ordering import (
    top_per_group,
    with_row_number,
    with_running_totals,
)
from tallyworks.operators.rows import repeat
from tallyworks.plans.models.timeline import with_age
from tallyworks.workspace import materialize

# The number of buyers with which an item makes the most telling favourite.
_MIN_INFORMATIVE_BUYERS = 50


def recommend(
    purchases: DataFrame, offers: int = 10, prior: float = 10.0, held_out_days: int = 14
) -> DataFrame:
    """For each customer of the history, ``offers`` items that they have not bought, best first.

    Customers with the same favourite item form a *circle*. An item's ``score`` is the share of the
    circle that bought it, as if ``prior`` average customers belonged to the circle too. So every
    circle scores every item, and a small one leans on the best sellers. Whoever owns n items finds
    their offers among their circle's first n + ``offers``, so the work is linear in the history.
    """
    history = with_age(purchases, held_out_days, "customer_id", "item_id").filter(
        "age >= 0"
    )
    owned = materialize(
        history.groupBy("customer_id", "item_id").agg(F.count("*").alias("lines"))
    )
    buyers = count_by_key(owned, "item_id", "buyers")
    items = LookupTable(
        with_row_number(buyers, [F.desc("buyers"), "item_id"], "position"), stored=True
    )
    customers = LookupTable(_assign_peer_groups(items.join(owned, ["item_id"]), offers))
    rankings = _rank_items_by_peer_group(
        customers.join(owned, ["customer_id"]), customers, items, prior
    )

    positions = repeat(customers.table, "depth", "position", spread=True)
    candidates = LookupTable(rankings).join(positions, ["circle", "position"])
    # Judged by its compressed files, a history of millions of rows would be broadcast.
    fresh = candidates.join(
        owned.hint("merge"), ["customer_id", "item_id"], "left_anti"
    )
    chosen = top_per_group(fresh, ["customer_id"], ["position"], offers)
    return chosen.select("customer_id", "place", "item_id", "score")


def _assign_peer_groups(owned: DataFrame, offers: int) -> DataFrame:
    """Each customer's ``circle``, and the ``depth`` to which they need its ranking.

    An item that everyone buys says little about a customer, and one with very few buyers has
    too small a circle to learn from; those in between pull most.
    """
    pull = (
        F.col("lines") * F.sqrt("buyers") / (F.col("buyers") + _MIN_INFORMATIVE_BUYERS)
    )
    return owned.groupBy("customer_id").agg(
        F.max(F.struct(pull, "item_id"))["item_id"].alias("circle"),
        (F.count("*") + offers).alias("depth"),
    )


def _rank_items_by_peer_group(
    owned: DataFrame, customers: LookupTable, items: LookupTable, prior: float
) -> DataFrame:
    """Each circle's items by ``score``, with their ``position``, as deep as a member needs.

    Among the items that no member bought, the best sellers score highest. So the first ``depth``
    best sellers and the members' own items include all that can rank that high.
    """
    sizes = F.count("*").alias("members"), F.max("depth").alias("depth")
    circles = LookupTable(customers.table.groupBy("circle").agg(*sizes))
    sellers = items.join(
        repeat(circles.table, "depth", "position", spread=True), ["position"]
    )
    votes = owned.selectExpr("circle", "item_id", "1 AS vote").union(
        sellers.selectExpr("circle", "item_id", "0")
    )
    counted = votes.groupBy("circle", "item_id").agg(F.sum("vote").alias("votes"))
    expected = F.col("buyers") * (prior / max(customers.count, 1))
    score = (F.col("votes") + expected) / (F.col("members") + prior)
    scored = circles.join(items.join(materialize(counted), ["item_id"]), ["circle"])
    ranked = with_running_totals(
        scored.select("circle", "depth", "item_id", score.alias("score")),
        [F.desc("score"), "item_id"],
        {"position": F.lit(1)},
        within=["circle"],
    )
    return ranked.filter("position <= depth").select(
        "circle", "position", "item_id", "score"
    )

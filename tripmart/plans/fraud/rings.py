"""Graph analysis of accounts linked by shared cards, email addresses or phone numbers.

Accounts that share an identifier are connected in a star, to one representative account or to the
identifier itself, rather than pairwise. The graph therefore grows linearly with the table, and
high-frequency identifiers do not need to be filtered out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.graphs import connected_components, shortest_paths
from tripmart.operators.joins import skew_join
from tripmart.plans.disputes.orders import flag_disputed
from tripmart.plans.disputes.state import LOST
from tripmart.plans.fraud.identifiers import IDENTIFIER, extract_identifiers
from tripmart.sources.scratch import materialize


def customer_rings(seats: DataFrame, webhooks: DataFrame) -> DataFrame:
    """Return each account's ring ID (minimum ``cus_id``), ring size and disputed account count."""
    edges = _shared_identifiers(seats).selectExpr(
        "cus_id AS node", "least_account AS neighbour"
    )
    rings = connected_components(edges).toDF("cus_id", "ring_id")
    accounts = (
        flag_disputed(
            seats.filter("cus_id IS NOT NULL").select("cus_id", "ord_id"), webhooks
        )
        .groupBy("cus_id")
        .agg(F.expr("max(was_disputed) AS was_disputed"))
        .join(rings, "cus_id", "left")
        .withColumn("ring_id", F.coalesce("ring_id", "cus_id"))
    )
    members = materialize(accounts).rows
    ring_counts = members.groupBy("ring_id").agg(
        F.expr("count(*) AS ring_accounts"),
        F.expr("count_if(was_disputed) AS ring_disputed_accounts"),
    )
    return skew_join(members.select("cus_id", "ring_id"), ring_counts, ["ring_id"])


def dispute_proximity(seats: DataFrame, webhooks: DataFrame) -> DataFrame:
    """Find each account's nearest account with a lost chargeback, and the hop count to it."""
    account = "struct(cus_id, '' AS identifier_type, '' AS identifier)"
    identifier = "struct(0L AS cus_id, identifier_type, identifier)"
    # Weight the edges 1 and 0 so that account -> identifier -> account counts as one hop.
    edges = _shared_identifiers(seats).selectExpr(
        f"inline(array(struct({account}, {identifier}, 1), struct({identifier}, {account}, 0)))"
        " AS (node, neighbour, length)"
    )
    lost_chargebacks = webhooks.filter(f"kind = 'chargeback' AND status = '{LOST}'")
    sources = (
        flag_disputed(seats.select("cus_id", "ord_id").dropna(), lost_chargebacks)
        .filter("was_disputed")
        .selectExpr(f"{account} AS node", "cus_id AS source")
        .distinct()
    )
    distances = shortest_paths(materialize(edges).rows, sources).filter(
        "node.identifier_type = ''"
    )
    return distances.selectExpr(
        "node.cus_id", "distance AS hops", "source AS nearest_source"
    )


def _shared_identifiers(seats: DataFrame) -> DataFrame:
    """Return each account's shared identifiers, with the minimum account ID per identifier."""
    account_identifiers = extract_identifiers(seats, "cus_id")
    shared = (
        account_identifiers.groupBy(*IDENTIFIER)
        .agg(
            F.expr("min(cus_id) AS least_account"),
            F.expr("max(cus_id) AS greatest_account"),
        )
        .filter("least_account < greatest_account")
        .drop("greatest_account")
    )
    # Materialize the few shared identifiers: knowing their size, Spark can avoid another shuffle.
    return skew_join(
        account_identifiers, materialize(shared).rows, IDENTIFIER
    ).distinct()

"""Column definitions and transformations for the anti-fraud mart.

The grain is one row per distinct seat and distinct notification of the same order, so summing
``valor_do_cbk`` directly counts a dispute once per seat and notification.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.dates import micros_between, start_of_day
from tripmart.functions.numbers import parse_double
from tripmart.functions.text import matches_pattern
from tripmart.operators.columns import TypeOverride, select_as
from tripmart.operators.joins import skew_join
from tripmart.operators.selective import key_list, rows_listed

# The mart's 45 columns in output order, mapped to their source columns (None if derived).
MART_COLUMNS = {
    "id_da_venda": "ord_id",
    "id_da_konduto": "ord_public_id",
    "data_de_pagamento": "pay_created_at",
    "valor_do_cbk": None,
    "data_do_cadastro": "cus_created_at",
    "id_do_cliente": "cus_id",
    "nome_do_cliente": "cus_name",
    "documento_do_cliente": "cus_cpf",
    "email_do_cliente": "cus_email",
    "data_de_nascimento_do_cliente": "cus_birthdate",
    "idade_titular": None,
    "nome_do_passageiro": "seat_name",
    "plataforma_de_venda": "sales_platform_group",
    "cms_nome_do_grupo": "cms_name",
    "operadora": "ope_name",
    "canal": "channel",
    "estado_de_origem": "ori_state",
    "origem": "ori_name",
    "estado_de_destino": "des_state",
    "destino": "des_name",
    "rota": None,
    "data_da_viagem": "res_departure_at",
    "id_de_pagamento": "gateway_id",
    "meio_de_pagamento": "gateway_payment",
    "metodo_de_pagamento": "pay_payment_method",
    "bandeira": "pay_card_type",
    "banco": "pay_issuing_bank",
    "seis_digitos_cartao": "pay_bin",
    "quatro_digitos_cartao": "pay_last_4",
    "titular_do_cartao": "pay_card_holder_name",
    "data_de_nasc_do_titular_do_cartao": "pay_holder_birthdate",
    "telefone_do_titular_do_cartao": "pay_holder_phone",
    "qtd_de_parcelas": "pay_installments",
    "tipo_de_viagem": None,
    "antecipacao": None,
    "data_da_disputa": "dispute_created_at",
    "tipo_de_disputa": "kind",
    "status_da_disputa": "status",
    "motivo_da_disputa": "reason",
    "data_de_recebimento_da_disputa": "received_date",
    "disputar_ate": "reply_by_date",
    "prazo_de_disputa": None,
    "maturacao_de_cbk": None,
    "status_da_viagem": None,
    "ultima_atualizacao": "updated_at",
}
AMOUNT_AS_FLOAT = TypeOverride("amount_disputed", "valor_do_cbk", parse_double)
# Spark config key: the number of consecutive order IDs per partition in newly created tables.
ORDERS_PER_PART_SETTING = "spark.tripmart.ordersPerPart"
# Partition IDs wrap around at this limit, which bounds the size of any affected-partition list.
_MAX_PARTS = 65_536


def order_range_partition_expr(spark: SparkSession, order_id_col: str) -> str:
    """Return a SQL expression that partitions by order ID range to co-locate an order's rows."""
    range_size = int(spark.conf.get(ORDERS_PER_PART_SETTING, "1000000"))
    return f"pmod({order_id_col} div {range_size}, {_MAX_PARTS})"


def disputed_amount() -> Column:
    """Parse the disputed amount as a double, returning null if it is missing or invalid."""
    return parse_double(F.col("amount_disputed"))


@cache
def has_unreadable_amount() -> Column:
    """Flag notifications whose amount cannot be parsed. Null amounts are considered valid."""
    return F.isnotnull("amount_disputed") & F.isnull(disputed_amount())


def route_label() -> Column:
    """Format a seat's route as ``origin - destination``, or null if either is null."""
    return F.concat("ori_name", F.lit(" - "), "des_name")


def trip_scope() -> Column:
    """Classify a trip as 'estadual' (intrastate) or 'interestadual' (interstate).

    The destination state is used as a pattern to match against the origin state.
    """
    is_same_state = matches_pattern(F.col("ori_state"), F.col("des_state"))
    return F.when(is_same_state, "estadual").otherwise("interestadual")


@cache
def derived_columns() -> dict[str, Column]:
    """Return the derived anti-fraud columns for a seat-notification pair.

    Durations are in microseconds, except ``prazo_de_disputa``, which is a date difference in days.
    ``idade_titular`` is the customer's birth date minus the payment time, so it is negative.
    """
    paid_at, departs_at, received_date = map(
        F.col, ("pay_created_at", "res_departure_at", "received_date")
    )
    is_upcoming_trip = departs_at > start_of_day(received_date)
    return {
        "idade_titular": micros_between(paid_at, F.col("cus_birthdate")),
        "rota": route_label(),
        "tipo_de_viagem": trip_scope(),
        "antecipacao": micros_between(paid_at, departs_at),
        "prazo_de_disputa": F.datediff("reply_by_date", received_date),
        "maturacao_de_cbk": micros_between(paid_at, received_date),
        "status_da_viagem": F.when(is_upcoming_trip, "nao finalizada").otherwise(
            "finalizada"
        ),
    }


def distinct_notifications(webhooks: DataFrame) -> DataFrame:
    """Return valid notifications with ``ord_id`` and ``valor_do_cbk``, deduplicating redeliveries."""
    return (
        webhooks.filter(F.isnotnull("order_id") & ~has_unreadable_amount())
        .withColumn("valor_do_cbk", disputed_amount())
        .withColumnRenamed("order_id", "ord_id")
        .drop("hook_id", "amount_disputed")
        .distinct()
    )


def seat_notification_pairs(seats: DataFrame, notifications: DataFrame) -> DataFrame:
    """Join distinct seats to the output of ``distinct_notifications`` on order ID.

    Every input column is carried into the mart, so distinct inputs produce distinct rows.
    Deduplicating before the join avoids fan-out from duplicates, and only the small subset of
    seats in disputed orders needs to be deduplicated.
    """
    disputed_seats = rows_listed(seats, "ord_id", key_list(notifications, "ord_id"))
    return skew_join(disputed_seats.distinct(), notifications, ["ord_id"])


def to_mart_layout(pairs: DataFrame) -> DataFrame:
    """Add the derived columns and select the mart columns under their business names."""
    column_mapping = {name: source or name for name, source in MART_COLUMNS.items()}
    return select_as(pairs.withColumns(derived_columns()), column_mapping)


def mart_rows(seats: DataFrame, webhooks: DataFrame) -> DataFrame:
    """Build the full anti-fraud mart."""
    return to_mart_layout(
        seat_notification_pairs(seats, distinct_notifications(webhooks))
    )


def unreadable_notifications(seats: DataFrame, webhooks: DataFrame) -> DataFrame:
    """Return notifications excluded from the mart solely because of an unparseable amount."""
    invalid_webhooks = webhooks.filter(has_unreadable_amount())
    order_ids = seats.selectExpr("ord_id AS order_id")
    matched_ids = rows_listed(
        order_ids, "order_id", key_list(invalid_webhooks, "order_id")
    ).distinct()
    return skew_join(invalid_webhooks, matched_ids, ["order_id"], "left_semi")

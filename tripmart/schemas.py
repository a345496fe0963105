"""Table schemas and business keys. Column names match the warehouse."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name.lower(), dtype) for name, dtype in columns.items()]
    )


# The fields kept from a ticket record, as named in the carrier API, in table column order.
TICKET_FIELDS = (
    "transacaoId",
    "transacaoIdOriginal",
    "categoriaId",
    "empresa",
    "nomePassageiro",
    "documentoPassageiro",
    "documento2Passageiro",
    "tipoDocumentoPassageiro",
    "tipoDocumento2Passageiro",
    "cpf",
    "dataHoraVenda",
    "dataHoraViagem",
    "rutaId",
    "numeroImpresso",
    "numeroSistema",
    "origem",
    "destino",
    "servico",
    "status",
    "tarifa",
    "precoBase",
    "pedagio",
    "taxaEmbarque",
    "outros",
    "agenciaId",
    "usuarioId",
    "estacaoId",
    "poltrona",
    "tipoVenda",
    "prefixo",
    "motivoDesconto",
    "numeroBpe",
    "porcentagemDesconto",
    "telefone",
)
# The two ticket fields stored as integers; all others remain strings.
TICKET_ID_FIELDS = ("agenciaId", "usuarioId")
TICKETS = _schema(
    **{name: LONG if name in TICKET_ID_FIELDS else TEXT for name in TICKET_FIELDS}
)
# Ticket deduplication key. A status change creates a new row; a fare change does not.
TICKET_KEY = (
    "empresa",
    "nomepassageiro",
    "documentopassageiro",
    "datahoravenda",
    "origem",
    "destino",
    "servico",
    "status",
    "poltrona",
    "numerobpe",
)
TICKET_NON_KEY_COLUMNS = tuple(name for name in TICKETS.names if name not in TICKET_KEY)

# The required fields of a departure record, as named in the API, in table column order.
DEPARTURE_FIELDS = {
    "servico": TEXT,
    "rutaId": LONG,
    "prefixoLinha": TEXT,
    "marcaId": LONG,
    "grupo": TEXT,
    "grupoOrigemId": LONG,
    "grupoDestinoId": LONG,
    "saida": TEXT,
    "chegada": TEXT,
    "dataCorrida": DATE,
    "dataSaida": DATE,
    "poltronasLivres": INT,
    "poltronasTotal": INT,
    "preco": DOUBLE,
    "precoOriginal": DOUBLE,
    "classe": TEXT,
    "empresa": TEXT,
    "empresaId": LONG,
    "km": DOUBLE,
    "cnpj": TEXT,
    "modalidadeBpe": TEXT,
}
DEPARTURES = _schema(**DEPARTURE_FIELDS)
# Departure deduplication key. Differences in price, class and available seats are ignored.
DEPARTURE_KEY = (
    "servico",
    "rutaid",
    "prefixolinha",
    "marcaid",
    "grupo",
    "grupoorigemid",
    "grupodestinoid",
    "saida",
    "datacorrida",
    "poltronastotal",
    "empresaid",
    "chegada",
)
DEPARTURE_NON_KEY_COLUMNS = tuple(
    name for name in DEPARTURES.names if name not in DEPARTURE_KEY
)

SEATS = _schema(
    ord_id=LONG,
    ord_public_id=TEXT,
    pay_created_at=TIMESTAMP_NTZ,
    cus_created_at=TIMESTAMP_NTZ,
    cus_id=LONG,
    cus_name=TEXT,
    cus_cpf=TEXT,
    cus_email=TEXT,
    cus_birthdate=DATE,
    seat_name=TEXT,
    sales_platform_group=TEXT,
    cms_name=TEXT,
    ope_name=TEXT,
    channel=TEXT,
    ori_state=TEXT,
    ori_name=TEXT,
    des_state=TEXT,
    des_name=TEXT,
    res_departure_at=TIMESTAMP_NTZ,
    gateway_id=TEXT,
    gateway_payment=TEXT,
    pay_payment_method=TEXT,
    pay_card_type=TEXT,
    pay_issuing_bank=TEXT,
    pay_bin=TEXT,
    pay_last_4=TEXT,
    pay_card_holder_name=TEXT,
    pay_holder_birthdate=DATE,
    pay_holder_phone=TEXT,
    pay_installments=INT,
)
# The merchant never receives full card numbers, so this composite key identifies a card instead.
CARD_KEY = ("pay_bin", "pay_last_4", "pay_holder_birthdate")

NOTIFICATIONS = _schema(
    hook_id=LONG,
    order_id=LONG,
    amount_disputed=TEXT,
    dispute_created_at=TIMESTAMP_NTZ,
    kind=TEXT,
    status=TEXT,
    reason=TEXT,
    received_date=DATE,
    reply_by_date=DATE,
    updated_at=TIMESTAMP_NTZ,
)
DISPUTE_KEY = ("order_id", "dispute_created_at")

TICKET_RESPONSES = _schema(
    response_id=LONG,
    empresa_id=LONG,
    servico=TEXT,
    trip_date=DATE,
    fetched_at=TIMESTAMP_NTZ,
    status_code=INT,
    error=TEXT,
    elapsed_ms=INT,
    body=TEXT,
)
TICKET_REQUEST_KEY = ("empresa_id", "servico", "trip_date")

LOOKUP_RESPONSES = _schema(
    response_id=LONG,
    origem=TEXT,
    destino=TEXT,
    dia=DATE,
    fetched_at=TIMESTAMP_NTZ,
    body=TEXT,
)
LOOKUP_KEY = ("origem", "destino", "dia")
ROUTE_KEY = ("origem", "destino")

BACKFILL_REQUESTS = _schema(
    request_id=LONG,
    empresa_id=LONG,
    servico=TEXT,
    data_inicio=TEXT,
    data_fim=TEXT,
    requested_at=TIMESTAMP_NTZ,
)
CARRIER_HOSTS = _schema(empresa_id=LONG, operadora=TEXT, host=TEXT)
OPERATOR_INTERFACES = _schema(
    interface_id=LONG, operadora=TEXT, lookup_url=TEXT, calls_per_second=INT
)

TABLES = {
    "tickets_all": SEATS,
    "dispute_hooks": NOTIFICATIONS,
    "ticket_responses": TICKET_RESPONSES,
    "availability_responses": LOOKUP_RESPONSES,
    "rota": TICKETS,
    "disponibilidade_rota": DEPARTURES,
    "backfill_requests": BACKFILL_REQUESTS,
    "carrier_hosts": CARRIER_HOSTS,
    "operator_interfaces": OPERATOR_INTERFACES,
}

"""Submit incident and callback requests to their services from JSON files or the outbox.

Each task appends its outcomes to a table. Reading the outcomes does not resend requests, and a
restart sends only requests with no recorded outcome.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from leafmill.operators import tickets
from leafmill.operators.replies import CALLBACKS, INCIDENTS, parse_responses
from leafmill.runtime.scratch import materialize
from leafmill.sources.datasets import SCHEMAS
from leafmill.sources.files import read_json_records
from leafmill.sources.transports import TIMEOUT_SECONDS, Transport, deliver_records
from leafmill.sources.warehouse import Warehouse


def submit_incidents(
    warehouse: Warehouse,
    requests_path: str,
    form: tickets.IncidentForm,
    transport: Transport,
    timeout: float = TIMEOUT_SECONDS,
    max_senders: int | None = None,
) -> DataFrame:
    """Send valid incident requests and return the ``incident_outcomes`` table.

    Invalid requests are marked ``rejected`` and written to ``incident_quarantine`` with their
    validation errors. Lines that are malformed or have no request ID go to ``incident_unparsed``.
    """
    requests, unparsed = _read_requests(warehouse, requests_path, "incident_requests")
    validated = tickets.decide_incidents(requests, form)
    invalid = validated.filter(col("decision") == "rejected").select(
        "request_id", "problems"
    )
    warehouse.overwrite_all(
        incident_quarantine=invalid.distinct(), incident_unparsed=unparsed
    )

    valid = tickets.deduplicate_requests(
        validated.select("request_id", "payload").dropna()
    )
    pending = _filter_pending_requests(warehouse, "incident_outcomes", valid)
    sent = _send_requests(pending, INCIDENTS, transport, timeout, max_senders).drop(
        "contact_id"
    )
    rejected = _filter_pending_requests(
        warehouse,
        "incident_outcomes",
        warehouse.read("incident_quarantine", ["request_id"]),
    ).withColumn("outcome", lit("rejected"))
    outcomes = sent.unionByName(rejected, allowMissingColumns=True)
    return warehouse.append("incident_outcomes", outcomes)


def deliver_outbox(
    warehouse: Warehouse,
    transport: Transport,
    timeout: float = TIMEOUT_SECONDS,
    max_senders: int | None = None,
) -> DataFrame:
    """Send the pending requests that the intake stream queued in ``incident_outbox``.

    Returns the ``incident_outbox_outcomes`` table.
    """
    outcomes_table = "incident_outbox_outcomes"
    pending = _filter_pending_requests(
        warehouse, outcomes_table, warehouse.read("incident_outbox")
    )
    sent = _send_requests(pending, INCIDENTS, transport, timeout, max_senders)
    return warehouse.append(outcomes_table, sent.drop("contact_id"))


def submit_callbacks(
    warehouse: Warehouse,
    requests_path: str,
    transport: Transport,
    default_skill: int = tickets.DEFAULT_SKILL,
    timeout: float = TIMEOUT_SECONDS,
    max_senders: int | None = None,
) -> DataFrame:
    """Queue a callback for each request and return the ``callback_outcomes`` table.

    Requests whose phone number was replaced are recorded in ``callback_replaced_numbers``. Lines
    that are malformed or have no request ID go to ``callback_unparsed``.
    """
    requests, unparsed = _read_requests(warehouse, requests_path, "callback_requests")
    callbacks = tickets.callback_payloads(requests, default_skill)
    warehouse.overwrite_all(
        callback_replaced_numbers=callbacks.filter(col("phone_status") != "ok").drop(
            "payload"
        ),
        callback_unparsed=unparsed,
    )
    pending = _filter_pending_requests(warehouse, "callback_outcomes", callbacks)
    outcomes = _send_requests(pending, CALLBACKS, transport, timeout, max_senders)
    return warehouse.append("callback_outcomes", outcomes)


def _read_requests(
    warehouse: Warehouse, path: str, dataset: str
) -> tuple[DataFrame, DataFrame]:
    records = materialize(read_json_records(warehouse.spark, path, SCHEMAS[dataset]))
    is_request = col("unparsed").isNull() & col("request_id").isNotNull()
    return records.filter(is_request), records.filter(~is_request)


def _filter_pending_requests(
    warehouse: Warehouse, table: str, requests: DataFrame
) -> DataFrame:
    if not warehouse.exists(table):
        return requests
    return requests.join(
        warehouse.read(table, ["request_id"]), "request_id", "left_anti"
    )


def _send_requests(
    requests: DataFrame,
    endpoint: str,
    transport: Transport,
    timeout: float,
    max_senders: int | None,
) -> DataFrame:
    routed_requests = requests.withColumn("endpoint", lit(endpoint))
    responses = parse_responses(
        deliver_records(routed_requests, transport, timeout, max_senders)
    )
    no_response = col("silent")
    return responses.withColumns(
        {
            "outcome": when(no_response, "no_reply").otherwise(col("outcome")),
            "error": when(no_response, None).otherwise(col("error")),
        }
    ).drop("endpoint", "silent", "success", "exception_kind", "exception_message")

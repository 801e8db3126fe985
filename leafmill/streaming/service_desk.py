"""Stream processing of incident requests and service replies.

No watermark is set because duplicate and late rows must be handled correctly regardless of delay.
The state store holds an id or a small row per request or reply on the executors' disks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leafmill.operators.replies import hourly_failures, match_replies
from leafmill.operators.tickets import (
    IncidentForm,
    decide_incidents,
    deduplicate_requests,
)
from leafmill.sources.transports import TIMEOUT_SECONDS
from leafmill.sources.warehouse import Warehouse
from leafmill.streaming.runner import append_to_tables, upsert_streaming_aggregate


def ingest_incidents(
    warehouse: Warehouse, requests: DataFrame, form: IncidentForm
) -> DataFrame:
    """Deduplicate and triage new requests, and return the ``incident_decisions`` table.

    Payloads are then routed to ``incident_outbox``, severe incidents also to ``callback_queue``,
    and invalid requests with their validation errors to ``incident_intake_quarantine``.
    """
    decisions = decide_incidents(deduplicate_requests(requests), form)
    append_to_tables(warehouse, incident_decisions=decisions)

    stored_decisions = warehouse.read_stream("incident_decisions")
    rejected = stored_decisions.filter(col("decision") == "rejected")
    append_to_tables(
        warehouse,
        incident_outbox=stored_decisions.select("request_id", "payload").dropna(),
        callback_queue=stored_decisions.select("request_id", "skill").dropna(),
        incident_intake_quarantine=rejected.select("request_id", "problems"),
    )
    return warehouse.read("incident_decisions")


def track_replies(
    warehouse: Warehouse, requests: DataFrame, replies: DataFrame
) -> DataFrame:
    """Update ``reply_matches`` with whether each request was answered within the timeout."""
    matches = match_replies(requests, replies, TIMEOUT_SECONDS)
    return upsert_streaming_aggregate(
        warehouse, "reply_matches", matches, ["request_id"]
    ).read()


def track_failures(warehouse: Warehouse, replies: DataFrame) -> DataFrame:
    """Update ``hourly_failures``, counting late replies in their event-time hour."""
    hourly_stats = hourly_failures(replies)
    return upsert_streaming_aggregate(
        warehouse, "hourly_failures", hourly_stats, ["endpoint", "hour_start"]
    ).read()

"""Parse replies from the ticket and callback services and reconcile them with requests.

Reply bodies are classified before the shuffle, so only narrow rows are shuffled. Replies are
aggregated to one row per request before they are joined to the requests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    map_contains_key,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from leafmill.functions.records import get_json_field, json_object, utc_date
from leafmill.operators.tickets import deduplicate_requests, needs_callback
from leafmill.runtime.balancing import deduplicate_by_key

INCIDENTS = "incidents"
CALLBACKS = "callbacks"


def _classify_outcome(parsed_body: Column) -> Column:
    status = col("status_code")
    return (
        when(status.isNull() & (col("exception_kind") == "request"), "request_error")
        .when(~status.between(200, 299), "http_error")
        .when(status.isNotNull() & parsed_body.isNotNull(), "success")
        .otherwise("unexpected_error")
    )


def reply_outcomes(replies: DataFrame) -> DataFrame:
    """Deduplicate replies and replace their content with an ``outcome``.

    ``success`` requires a 2xx status and a JSON object body. The failures are ``http_error``,
    ``request_error`` when the service was not reached, and ``unexpected_error``.
    """
    outcome = _classify_outcome(json_object(col("body"))).alias("outcome")
    outcomes = replies.select(
        "reply_id", "endpoint", "request_id", "replied_at", outcome
    )
    return deduplicate_by_key(outcomes, "reply_id")


def parse_responses(replies: DataFrame) -> DataFrame:
    """Add ``outcome``, ``success``, the parsed fields on success and ``error`` on failure.

    ``status_code`` is kept only for HTTP errors.
    """
    outcome = col("outcome")
    status = col("status_code")
    parsed_body = col("members")
    is_incident = col("endpoint") == INCIDENTS
    is_callback = col("endpoint") == CALLBACKS
    is_success = outcome == "success"
    details = (
        when(is_callback, get_json_field(parsed_body, "data"))
        .when(is_incident & ~map_contains_key(parsed_body, "incident_data"), "{}")
        .when(is_incident, get_json_field(parsed_body, "incident_data"))
    )
    error = (
        when(
            outcome == "http_error",
            _concat_non_null("HTTP error ", status, ": ", col("body")),
        )
        .when(
            outcome == "request_error",
            _concat_non_null("Request error: ", col("exception_message")),
        )
        .when(
            status.isNull(),
            _concat_non_null("Unexpected error: ", col("exception_message")),
        )
        .when(~is_success, "Unexpected error: body is not a JSON object")
    )
    fields = {
        "success": is_success,
        "message": when(is_success, get_json_field(parsed_body, "message")),
        "contact_id": when(
            is_success & is_callback, get_json_field(parsed_body, "contactId")
        ),
        "details": when(is_success, details),
        "error": error,
        "status_code": when(outcome == "http_error", status),
    }
    return (
        replies.withColumn("members", json_object(col("body")))
        .withColumn("outcome", _classify_outcome(parsed_body))
        .withColumns(fields)
        .drop("members")
    )


def _concat_non_null(*parts: Column | str) -> Column:
    """Concatenate literals and columns, skipping nulls."""
    return concat_ws("", *map(lit, parts))


def daily_summary(replies: DataFrame) -> DataFrame:
    """Count replies by outcome for each endpoint and UTC day."""
    outcome = col("outcome")
    return (
        reply_outcomes(replies)
        .groupBy("endpoint", utc_date("replied_at").alias("day"))
        .agg(
            count("*").alias("replies"),
            count_distinct("request_id").alias("requests"),
            count_if(outcome == "success").alias("successes"),
            count_if(outcome == "http_error").alias("http_errors"),
            count_if(outcome == "request_error").alias("request_errors"),
            count_if(outcome == "unexpected_error").alias("unexpected_errors"),
        )
        .withColumn(
            "failure_share", (col("replies") - col("successes")) / col("replies")
        )
    )


def hourly_failures(replies: DataFrame) -> DataFrame:
    """Count replies and failures per endpoint and UTC hour, for batch or streaming input."""
    hour = timestamp_seconds(floor(unix_seconds("replied_at") / 3600) * 3600)
    return (
        reply_outcomes(replies)
        .groupBy("endpoint", hour.alias("hour_start"))
        .agg(
            count("*").alias("replies"),
            count_if(col("outcome") != "success").alias("failures"),
        )
        .withColumn("failure_share", col("failures") / col("replies"))
    )


def get_pending_requests(
    incidents: DataFrame, callbacks: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return requests without a successful reply, with their attempt count and last outcome."""

    def with_endpoint(requests: DataFrame, endpoint: str) -> DataFrame:
        return requests.select(
            lit(endpoint).alias("endpoint"), "request_id", "requested_at"
        )

    join_keys = ["endpoint", "request_id"]
    requests = with_endpoint(incidents, INCIDENTS).union(
        with_endpoint(callbacks, CALLBACKS)
    )
    attempts = (
        reply_outcomes(replies)
        .groupBy(join_keys)
        .agg(
            count("*").alias("attempts"),
            bool_or(col("outcome") == "success").alias("delivered"),
            F.max(struct("replied_at", "reply_id", "outcome")).alias("last"),
        )
    )
    return (
        requests.dropDuplicates(join_keys)
        .join(attempts, join_keys, "left")
        .filter(~col("delivered").eqNullSafe(True))
        .select(
            *requests.columns,
            coalesce("attempts", lit(0)).alias("attempts"),
            coalesce("last.outcome", lit("no_reply")).alias("last_outcome"),
            col("last.replied_at").alias("last_replied_at"),
        )
    )


def escalation_follow_up(
    incidents: DataFrame, callbacks: DataFrame, replies: DataFrame
) -> DataFrame:
    """Report ticket status, callback counts and time to first callback per high-impact incident."""

    def with_delivery_status(requests: DataFrame, endpoint: str) -> DataFrame:
        is_success = _classify_outcome(json_object(col("body"))) == "success"
        delivered = replies.filter((col("endpoint") == endpoint) & is_success).select(
            "request_id", lit(True).alias("delivered")
        )
        return deduplicate_requests(requests).join(
            deduplicate_requests(delivered), "request_id", "left"
        )

    callback_stats = (
        with_delivery_status(callbacks, CALLBACKS)
        .groupBy(col("incident_request_id").alias("request_id"))
        .agg(
            count("*").alias("callbacks"),
            count("delivered").alias("queued_callbacks"),
            F.min("requested_at").alias("first_asked_at"),
        )
    )
    wait_seconds = (unix_micros("first_asked_at") - unix_micros("requested_at")) / 1e6
    return (
        with_delivery_status(incidents.filter(needs_callback()), INCIDENTS)
        .join(callback_stats, "request_id", "left")
        .select(
            "request_id",
            "impact",
            col("delivered").isNotNull().alias("ticket_created"),
            coalesce("callbacks", lit(0)).alias("callbacks"),
            coalesce("queued_callbacks", lit(0)).alias("queued_callbacks"),
            wait_seconds.alias("first_callback_seconds"),
        )
    )


def match_replies(
    requests: DataFrame, replies: DataFrame, timeout_seconds: int = 30
) -> DataFrame:
    """Match each incident request to its first reply within the timeout, in batch or streaming.

    Time is divided into buckets as long as the timeout. A request is assigned to its own bucket,
    and a reply to its own and the previous one. A single aggregation then matches them regardless
    of arrival order, and each group holds only one request's distinct replies from two buckets.
    """
    timeout_micros = timeout_seconds * 1_000_000
    requested_at = unix_micros("requested_at")
    replied_at = unix_micros("replied_at")

    def time_bucket(epoch_micros: Column) -> Column:
        return call_function("div", epoch_micros, lit(timeout_micros))

    bucketed_requests = requests.select(
        "request_id",
        time_bucket(requested_at).alias("slot"),
        requested_at.alias("asked"),
    )
    incident_replies = replies.filter(
        (col("endpoint") == INCIDENTS) & col("status_code").isNotNull()
    )
    bucketed_replies = incident_replies.select(
        "request_id",
        explode(array(time_bucket(replied_at), time_bucket(replied_at) - 1)).alias(
            "slot"
        ),
        struct(replied_at.alias("at"), "reply_id", "status_code").alias("answer"),
    )
    timely_replies = F.filter(
        "answers", lambda reply: (reply["at"] - col("asked")).between(0, timeout_micros)
    )
    return (
        bucketed_requests.unionByName(bucketed_replies, allowMissingColumns=True)
        .groupBy("request_id", "slot")
        .agg(F.min("asked").alias("asked"), collect_set("answer").alias("answers"))
        .dropna(subset="asked")
        .withColumn("first", array_min(timely_replies))
        .select(
            "request_id",
            col("first").isNotNull().alias("answered"),
            "first.reply_id",
            "first.status_code",
            floor((col("first.at") - col("asked")) / 1000).alias("wait_ms"),
        )
    )

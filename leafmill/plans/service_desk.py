"""Queries over service-desk requests and replies. All queries deduplicate rows by ID."""

from pyspark.sql import DataFrame, SparkSession

from leafmill.operators import replies, tickets
from leafmill.sources.datasets import read_dataset


def _read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "incident_requests")


def _read_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "callback_requests")


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "service_replies")


def incident_form(spark: SparkSession, data_dir: str) -> tickets.IncidentForm:
    """Build the incident form from the ``field_choices`` dataset."""
    return tickets.IncidentForm(read_dataset(spark, data_dir, "field_choices"))


def incident_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required fields and disallowed values in each incident request."""
    return tickets.validate_incidents(
        _read_incidents(spark, data_dir), incident_form(spark, data_dir)
    )


def incident_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON payload and final subject line for each request with all required fields."""
    return tickets.incident_payloads(_read_incidents(spark, data_dir))


def callback_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and normalize each callback request's phone number and build its JSON payload."""
    return tickets.callback_payloads(_read_callbacks(spark, data_dir))


def callback_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route high- and critical-impact incidents to the skill queue for their incident type."""
    return tickets.route_callbacks(
        _read_incidents(spark, data_dir), incident_form(spark, data_dir)
    )


def reply_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw reply into a success flag and either response fields or an error message."""
    parsed_df = replies.parse_responses(
        _read_replies(spark, data_dir).dropDuplicates(["reply_id"])
    )
    return parsed_df.select(
        "reply_id",
        "success",
        "message",
        "contact_id",
        "details",
        "error",
        "status_code",
    )


def delivery_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed deliveries per service and day, by error type."""
    return replies.daily_summary(_read_replies(spark, data_dir))


def delivery_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with no successful delivery so they can be fixed or retried."""
    return replies.get_pending_requests(
        _read_incidents(spark, data_dir),
        _read_callbacks(spark, data_dir),
        _read_replies(spark, data_dir),
    )


def escalation_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ticket status, queued callbacks and callback latency per high or critical incident."""
    return replies.escalation_follow_up(
        _read_incidents(spark, data_dir),
        _read_callbacks(spark, data_dir),
        _read_replies(spark, data_dir),
    )

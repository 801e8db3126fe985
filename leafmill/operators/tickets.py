"""Validate incident and callback requests and build payloads for the remote services."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    create_map,
    inline,
    lit,
    nullif,
    size,
    struct,
    to_json,
    when,
)

from leafmill.functions.records import clean_phone, phone_status
from leafmill.runtime.balancing import deduplicate_by_key

# The incident form's required fields, enumerated fields and default values.
REQUIRED_FIELDS = ("email", "incident_type", "symptom", "impact", "category", "service")
ENUMERATED_FIELDS = (
    "incident_type",
    "urgency",
    "impact",
    "category",
    "service",
    "source",
)
DEFAULTS = {"urgency": "Medium", "source": "Chat"}

# Impact levels that require a callback, and the fallback queue for calls without a skill.
CALLBACK_IMPACTS = ("High", "Critical")
DEFAULT_SKILL = 4354630

MAX_CHOICES = 100_000


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Keep one row per ``request_id``; duplicates are redeliveries."""
    return deduplicate_by_key(requests, "request_id")


def record_validation_errors(
    required: Sequence[str], choices: Mapping[str, Sequence[str]]
) -> Column:
    """Build a record's array of ``(field_name, problem, given_value)`` errors; empty if valid."""

    def validate_field(field: str) -> Column:
        value = col(field)
        error_type = when(value.isNull(), "missing" if field in required else None)
        if field in choices:
            error_type = error_type.when(
                ~value.isin(list(choices[field])), "not_allowed"
            )
        return struct(
            lit(field).alias("field_name"),
            error_type.alias("problem"),
            value.alias("given_value"),
        )

    fields = dict.fromkeys([*required, *choices])
    return F.filter(
        array(*map(validate_field, fields)), lambda entry: entry["problem"].isNotNull()
    )


class IncidentForm:
    """The allowed values of the form's fields, and the callback queue of each incident type.

    The ``(field_name, choice, skill)`` configuration table is size-checked and inlined as
    literals, so validation needs no join and works unchanged on streaming DataFrames.
    """

    def __init__(self, field_choices: DataFrame, default_skill: int = DEFAULT_SKILL):
        rows = field_choices.limit(MAX_CHOICES + 1).collect()
        if len(rows) > MAX_CHOICES:
            raise ValueError(f"a form can offer at most {MAX_CHOICES} choices")
        self.choices = {
            field: [row.choice for row in rows if row.field_name == field]
            for field in ENUMERATED_FIELDS
        }
        self.skills = {
            row.choice: row.skill for row in rows if row.field_name == "incident_type"
        }
        self.default_skill = default_skill

    def allows(self, field: str) -> Column:
        """Check whether the field exactly matches one of its allowed values."""
        return col(field).isin(self.choices[field])

    def problems(self) -> Column:
        """Return an incident request's validation errors; see ``record_validation_errors``."""
        return record_validation_errors(REQUIRED_FIELDS, self.choices)

    def own_skill(self) -> Column:
        """Look up the queue for the request's incident type; null if none is configured."""
        queues = create_map(
            [lit(part) for route in self.skills.items() for part in route]
        )
        return queues.cast("map<string,int>")[col("incident_type")]

    def skill(self) -> Column:
        """Return the request's callback queue, falling back to the default."""
        return coalesce(self.own_skill(), lit(self.default_skill))


def validate_incidents(requests: DataFrame, form: IncidentForm) -> DataFrame:
    """Return ``(request_id, field_name, problem, given_value)`` for each invalid field."""
    return requests.select("request_id", inline(form.problems())).distinct()


def needs_callback() -> Column:
    """Check whether an incident's impact level requires a callback."""
    return col("impact").isin(*CALLBACK_IMPACTS)


def _with_default(field: str) -> Column:
    return coalesce(field, lit(DEFAULTS[field])).alias(field)


def _non_empty_subject() -> Column:
    return nullif("subject", lit(""))


def incident_subject() -> Column:
    """Build the ticket subject from the incident type and the employee's subject, if any."""
    return concat_ws(": ", "incident_type", _non_empty_subject())


def incident_payload() -> Column:
    """Build the ticket service's JSON payload, applying defaults and omitting an empty subject."""
    optional_fields = [
        *map(_with_default, DEFAULTS),
        _non_empty_subject().alias("subject"),
    ]
    return to_json(
        struct(*REQUIRED_FIELDS, *optional_fields), {"ignoreNullFields": "true"}
    )


def incident_payloads(requests: DataFrame) -> DataFrame:
    """Build the payload and final subject for each request that has all required fields."""
    return deduplicate_requests(requests.dropna(subset=list(REQUIRED_FIELDS))).select(
        "request_id",
        *map(_with_default, DEFAULTS),
        _non_empty_subject().isNotNull().alias("has_subject"),
        incident_subject().alias("final_subject"),
        incident_payload().alias("payload"),
    )


def decide_incidents(requests: DataFrame, form: IncidentForm) -> DataFrame:
    """Assign each request a ``decision``: ``rejected``, ``ticket`` or ``ticket_and_callback``."""
    decision = (
        when(size("problems") > 0, "rejected")
        .when(needs_callback(), "ticket_and_callback")
        .otherwise("ticket")
    )
    return requests.withColumn("problems", form.problems()).select(
        "request_id",
        decision.alias("decision"),
        *map(_with_default, DEFAULTS),
        when(decision == "ticket_and_callback", form.skill()).alias("skill"),
        when(decision != "rejected", incident_payload()).alias("payload"),
        "problems",
    )


def route_callbacks(requests: DataFrame, form: IncidentForm) -> DataFrame:
    """Route each incident that needs a callback, valid or not, to the queue for its type."""
    return deduplicate_requests(requests.filter(needs_callback())).select(
        "request_id",
        "email",
        "incident_type",
        "impact",
        form.skill().alias("skill"),
        form.own_skill().isNull().alias("used_default"),
    )


def callback_payloads(
    requests: DataFrame, default_skill: int = DEFAULT_SKILL
) -> DataFrame:
    """Return each callback request with its cleaned phone number, queue and JSON payload."""
    payload = to_json(struct(col("phone_number").alias("phoneNumber"), "skill"))
    cleaned = deduplicate_requests(requests).select(
        "request_id",
        phone_status(col("phone_number")).alias("phone_status"),
        clean_phone(col("phone_number")).alias("phone_number"),
        coalesce("skill", lit(default_skill)).alias("skill"),
    )
    return cleaned.withColumn("payload", payload)

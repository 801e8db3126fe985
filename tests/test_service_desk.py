"""Tests for request submission. All addresses, numbers and malformed lines are synthetic."""

import json
import time
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import assert_true

from leafmill.jobs.submission import deliver_outbox, submit_callbacks, submit_incidents
from leafmill.operators.tickets import IncidentForm
from leafmill.sources.transports import HttpTransport, ReplayTransport, Reply, Transport
from tests.building import CHOICES, incident, reply, write_tree
from tests.comparing import collect_sorted


def to_json_lines(*records: dict) -> bytes:
    return "".join(
        json.dumps(record, default=str) + "\n" for record in records
    ).encode()


def make_mock_transport(log_path: Path) -> Transport:
    """Return a transport that logs each payload and responds based on its symptom field."""
    responses = {
        "fine": Reply(201, '{"message": "ok"}'),
        "bad": Reply(422, "no"),
        "mute": None,
    }

    class MockTransport(Transport):
        def send(self, request, timeout):
            with log_path.open("a") as log_file:
                log_file.write(request["payload"] + "\n")
            symptom = json.loads(request["payload"])["symptom"]
            time.sleep(60 if symptom == "slow" else 0)
            return responses[symptom]

    return MockTransport()


def test_each_request_has_one_outcome_and_is_not_resent(reopen, frame, tmp_path):
    form = IncidentForm(frame("field_choices", CHOICES))
    log_path = tmp_path / "sent"
    symptoms = ["fine", "bad", "slow", "crash", "mute"]
    requests = [
        incident(n, symptom=symptom, subject="") for n, symptom in enumerate(symptoms)
    ]
    lines = (
        to_json_lines(*requests, requests[0], incident(5, impact="high"))
        + b'{"request_id": 9,\n'
    )
    inbox = write_tree(tmp_path / "inbox", {"monday.json": lines})

    warehouse = reopen()
    outcomes = submit_incidents(
        warehouse, inbox, form, make_mock_transport(log_path), timeout=1
    )
    assert collect_sorted(
        outcomes, "request_id", "outcome", "status_code", "message", "error"
    ) == [
        (0, "success", None, "ok", None),
        (1, "http_error", 422, None, "HTTP error 422: no"),
        (2, "request_error", None, None, "Request error: no result within 1 seconds"),
        (3, "unexpected_error", None, None, "Unexpected error: 'crash'"),
        (4, "no_reply", None, None, None),
        (5, "rejected", None, None, None),
    ]
    validation_errors = [("impact", "not_allowed", "high")]
    assert collect_sorted(warehouse.read("incident_quarantine")) == [
        (5, validation_errors)
    ]
    assert warehouse.read("incident_unparsed").count() == 1

    write_tree(
        tmp_path / "inbox", {"tuesday.json": to_json_lines(incident(6, symptom="fine"))}
    )
    assert (
        submit_incidents(reopen(), inbox, form, make_mock_transport(log_path)).count()
        == 7
    )
    sent_payloads = [json.loads(line) for line in log_path.read_text().splitlines()]
    assert sorted(payload["symptom"] for payload in sent_payloads) == sorted(
        [*symptoms, "fine"]
    )
    for payload in sent_payloads:
        assert (payload["urgency"], payload["source"]) == ("Medium", "Chat")
        assert "subject" not in payload


def test_outbox_delivery_sends_only_new_requests(reopen, frame, tmp_path):
    def enqueue_and_deliver(*requests: tuple) -> list[tuple]:
        rows = [
            (request_id, json.dumps({"symptom": symptom}))
            for request_id, symptom in requests
        ]
        reopen().append(
            "incident_outbox", frame("request_id long, payload string", rows)
        )
        outcomes = deliver_outbox(
            reopen(), make_mock_transport(tmp_path / "sent"), max_senders=2
        )
        return collect_sorted(outcomes, "request_id", "outcome")

    first = enqueue_and_deliver((1, "fine"), (2, "bad"))
    assert first == [(1, "success"), (2, "http_error")]
    assert (
        enqueue_and_deliver((3, "mute"))
        == enqueue_and_deliver()
        == [*first, (3, "no_reply")]
    )
    assert len((tmp_path / "sent").read_text().splitlines()) == 3


def test_failed_append_keeps_rows_from_completed_tasks(warehouse, spark, tmp_path):
    def wait_for_first_task(batches):
        for batch in batches:
            while (
                batch["id"][0].as_py()
                and len(list(tmp_path.glob("warehouse/t/*/part-*"))) < 2
            ):
                time.sleep(0.1)
            yield batch

    df = spark.range(0, 2, 1, 2).mapInArrow(wait_for_first_task, "id long")
    with pytest.raises(Exception, match="stopped"):
        warehouse.append("t", df.filter(assert_true(df.id == 0, "stopped").isNull()))
    assert collect_sorted(warehouse.read("t")) == [(0,)]


def test_submit_callbacks_replays_recorded_replies(warehouse, frame, tmp_path):
    requests = to_json_lines(
        {"request_id": 1, "phone_number": "(202) 555-0100", "skill": 0},
        {"request_id": 2, "phone_number": "555"},
        {"request_id": 3},
    )
    replies = [
        reply(9, 1, 1, endpoint="callbacks", body='{"contactId": 70}'),
        reply(1, 1, 2, endpoint="callbacks", status_code=500),
        reply(2, 2, endpoint="callbacks", status_code=None, exception_kind="request"),
        reply(3, 3),
    ]
    inbox = write_tree(tmp_path / "inbox", {"calls.json": requests})
    transport = ReplayTransport(frame("service_replies", replies))
    outcomes = submit_callbacks(
        warehouse, inbox, transport, default_skill=7, max_senders=2
    )
    assert collect_sorted(
        outcomes, "request_id", "phone_number", "skill", "outcome", "contact_id"
    ) == [
        (1, "2025550100", 0, "success", "70"),
        (2, "9999999999", 7, "request_error", None),
        (3, "9999999999", 7, "no_reply", None),
    ]
    replaced = warehouse.read(
        "callback_replaced_numbers", ["request_id", "phone_status"]
    )
    assert collect_sorted(replaced) == [(2, "too_short"), (3, "missing")]


def test_http_transport_posts_payload_with_idempotency_key():
    with mock.patch("http.client.HTTPSConnection") as connection_cls:
        connection_cls().getresponse.return_value = mock.Mock(
            status=302, read=lambda: "é".encode()
        )
        transport = HttpTransport("https://desk.example.com/incidents?v=2")
        assert transport.send({"payload": "{}", "idempotency_key": "k"}, 30) == (
            302,
            "é",
        )
    connection_cls.assert_called_with("desk.example.com", timeout=30)
    headers = {"Content-Type": "application/json", "Idempotency-Key": "k"}
    connection_cls().request.assert_called_once_with(
        "POST", "/incidents?v=2", b"{}", headers
    )


def test_http_transport_reuses_connection_until_failure():
    request = {"payload": "{}", "idempotency_key": "k"}
    response = mock.Mock(read=lambda: b"")
    with mock.patch("http.client.HTTPConnection") as connection_cls:
        connection_cls.return_value.getresponse.side_effect = [
            response,
            response,
            TimeoutError,
            response,
        ]
        transport = HttpTransport("http://desk.example.com")
        for _ in range(2):
            transport.send(request, 30)
        assert connection_cls.call_count == 1
        with pytest.raises(TimeoutError):
            transport.send(request, 30)
        transport.send(request, 30)
    assert connection_cls.call_count == 2

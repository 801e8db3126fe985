"""Send one JSON payload per row to a remote service from the executors."""

import http.client
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import closing
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from leafmill.functions.ids import stable_id
from leafmill.operators.ranking import first_per_group
from leafmill.runtime.balancing import repartition_for_tasks
from leafmill.runtime.tasks import Record, map_records, time_limit

TIMEOUT_SECONDS = 30

# Keep tasks small to limit the number of requests resent on a task retry.
_REQUESTS_PER_TASK = 5000
_ATTEMPT_SCHEMA = """
    silent boolean, status_code int, body string, exception_kind string, exception_message string
"""


class Reply(NamedTuple):
    """An HTTP response."""

    status_code: int
    body: str | None


class Transport(ABC):
    """Base class for service clients. Instances are pickled, so each task gets its own copy."""

    def prepare(self, outbox_df: DataFrame) -> DataFrame:
        """Add any columns that ``send`` needs besides ``payload`` and ``idempotency_key``."""
        return outbox_df

    @abstractmethod
    def send(self, request: Record, timeout: float) -> Reply | None:
        """Send a request once. Return None for no response; raise OSError if unreachable."""

    def close(self) -> None:
        """Close any open connection. The next ``send`` reconnects."""


class HttpTransport(Transport):
    """POSTs payloads to a URL, using one connection per task. Redirects are not followed."""

    def __init__(self, url: str, headers: Mapping[str, str] | None = None):
        self.url = urlsplit(url)
        self.headers = {"Content-Type": "application/json", **(headers or {})}
        self._connection = None

    def send(self, request: Record, timeout: float) -> Reply:
        is_https = self.url.scheme == "https"
        connection_cls = (
            http.client.HTTPSConnection if is_https else http.client.HTTPConnection
        )
        resource = self.url._replace(scheme="", netloc="").geturl() or "/"
        headers = {**self.headers, "Idempotency-Key": request["idempotency_key"]}
        self._connection = self._connection or connection_cls(
            self.url.netloc, timeout=timeout
        )
        try:
            self._connection.request(
                "POST", resource, request["payload"].encode(), headers
            )
            response = self._connection.getresponse()
            return Reply(response.status, response.read().decode(errors="replace"))
        except BaseException:
            self.close()
            raise

    def close(self) -> None:
        if self._connection:
            self._connection.close()
            self._connection = None


class ReplayTransport(Transport):
    """Dry-run transport that replays the earliest logged response for each request."""

    def __init__(self, replies: DataFrame):
        self.replies = replies

    def __getstate__(self) -> dict:
        """Exclude the response log from pickling, as ``prepare`` joins it to the requests."""
        return {}

    def prepare(self, outbox_df: DataFrame) -> DataFrame:
        keys = ["endpoint", "request_id"]
        response = struct("status_code", "body", "exception_kind", "exception_message")
        earliest_df = first_per_group(self.replies, keys, ["replied_at", "reply_id"])
        return outbox_df.join(
            earliest_df.select(*keys, response.alias("recorded")), keys, "left"
        )

    def send(self, request: Record, timeout: float) -> Reply | None:
        response = request["recorded"]
        if response is None:
            return None
        if response["status_code"] is None:
            error_cls = (
                ConnectionError
                if response["exception_kind"] == "request"
                else RuntimeError
            )
            raise error_cls(response["exception_message"] or "")
        return Reply(response["status_code"], response["body"])


def deliver_records(
    outbox_df: DataFrame,
    transport: Transport,
    timeout: float = TIMEOUT_SECONDS,
    max_concurrency: int | None = None,
) -> DataFrame:
    """Send each ``(endpoint, request_id, payload)`` row once and add its response or error.

    Failures are recorded per row and not retried. Requests are sent lazily, so materialize the
    result. A retried task resends its rows with the same ``idempotency_key``.
    ``max_concurrency`` limits the number of tasks, and therefore of concurrent requests.
    """

    def try_send(request: Record) -> Record:
        try:
            with time_limit(timeout):
                reply = transport.send(request, timeout)
        except Exception as error:
            is_request_error = isinstance(error, (OSError, http.client.HTTPException))
            kind = "request" if is_request_error else "unexpected"
            return {"exception_kind": kind, "exception_message": str(error)}
        return reply._asdict() if reply else {"silent": True}

    def deliver(requests: Iterator[Record]) -> Iterator[Record]:
        with closing(transport):
            yield from (request | try_send(request) for request in requests)

    keyed_df = outbox_df.withColumn(
        "idempotency_key", stable_id("endpoint", "request_id")
    )
    requests_df = transport.prepare(keyed_df)
    if max_concurrency:
        requests_df = requests_df.repartition(max_concurrency, "request_id")
    else:
        count = outbox_df.count()
        requests_df = repartition_for_tasks(
            requests_df, "request_id", count, count / _REQUESTS_PER_TASK
        )
    return map_records(
        requests_df, deliver, _ATTEMPT_SCHEMA, keep=outbox_df.drop("payload").columns
    )

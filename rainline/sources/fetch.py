"""Sending planned requests to a remote service from the executors.

Requests are a DataFrame; ``fetch_requests`` runs them with ``mapInPandas``, so the
partition count caps how many requests are in flight (total rate = partitions x
per-partition rate). Each reply is returned as data (status, content type, body,
attempts, error), to be landed as a table before any parsing: Spark may recompute a
partition, and landing once keeps every later step from repeating requests.

The transport is injected: a picklable factory called once per partition returns a
function ``request(dict) -> (status, content_type, body)`` that raises
``TransportError`` on a connection problem or timeout. Credentials are read inside the
factory (from the executor's environment), never placed in columns or plans.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame

REPLY_FIELDS = "status int, content_type string, body string, attempts int, error string, landed_at timestamp"
REPLIES_HELD = 200  # replies that a task holds before it hands them on


class TransportError(Exception):
    """A connection error or timeout: the request may be retried."""


@dataclass(frozen=True)
class RetryPolicy:
    attempts: int = 3           # tries in all
    backoff: float = 1.5        # wait backoff ** (attempt - 1) seconds before a retry
    pause: float = 0.2          # pause after every request
    retry_status: tuple[int, ...] = field(default=(429, 500, 502, 503, 504))

    def retryable(self, status: int | None) -> bool:
        return status is not None and (status in self.retry_status or 500 <= status <= 599)


def call_with_retries(request: Callable[[dict], tuple], params: dict, policy: RetryPolicy,
                      sleep: Callable[[float], None] = time.sleep) -> dict:
    """One request with the retry policy: retry on 429, 5xx, connection errors and
    timeouts; any other status is final at once."""
    status = ctype = body = error = None
    attempt = 0
    for attempt in range(1, policy.attempts + 1):
        try:
            status, ctype, body = request(params)
            error = None if status == 200 else f"HTTP {status}"
            if not policy.retryable(status):
                break
        except TransportError as exc:
            status, ctype, body, error = None, None, None, str(exc) or exc.__class__.__name__
        if attempt < policy.attempts:
            sleep(policy.backoff ** (attempt - 1))
    sleep(policy.pause)
    return {"status": status, "content_type": ctype, "body": body, "attempts": attempt, "error": error}


def fetch_requests(requests: DataFrame, transport_factory: Callable[[], Callable[[dict], tuple]],
                   param_cols: list[str], policy: RetryPolicy = RetryPolicy(), partitions: int | None = None,
                   sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Run every request row through the transport; returns the request columns plus
    ``status, content_type, body, attempts, error, landed_at``.

    Without ``partitions`` the requests are dealt to as many tasks as a shuffle has: a plan
    of many requests often comes from few small files, and one task would send them all."""
    requests = requests.repartition(partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    _ship_by_value(transport_factory)
    out_schema = requests.schema.simpleString()[len("struct<"):-1].replace(":", " ") + ", " + REPLY_FIELDS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        request = transport_factory()
        for pdf in batches:
            for start in range(0, len(pdf), REPLIES_HELD):
                part, replies = pdf.iloc[start:start + REPLIES_HELD], []
                for params in part[param_cols].to_dict("records"):
                    r = call_with_retries(request, params, policy, sleep)
                    r["landed_at"] = pd.Timestamp.now(tz="UTC")
                    replies.append(r)
                yield pd.concat([part.reset_index(drop=True), pd.DataFrame(replies)], axis=1)

    return requests.mapInPandas(run, out_schema)


def _ship_by_value(*objs) -> None:
    """Send this module's code (and the transport's module) with each task, so
    executors run it without the package being installed on them."""
    import sys

    from pyspark import cloudpickle

    for mod in {__name__, *[getattr(o, "__module__", None) for o in objs]}:
        if mod and mod in sys.modules and mod not in ("__main__", "builtins"):
            cloudpickle.register_pickle_by_value(sys.modules[mod])


def http_transport(base_url: str, timeout: float = 30.0, token_env: str | None = None,
                   fixed_params: dict | None = None) -> Callable[[], Callable[[dict], tuple]]:
    """Factory of a GET transport for ``base_url`` with the request's parameters as the
    query string; a bearer token, if any, is read from ``token_env`` on the executor."""

    def factory() -> Callable[[dict], tuple]:
        import os
        headers = {"Accept": "application/json"}
        if token_env and os.environ.get(token_env):
            headers["Authorization"] = "Bearer " + os.environ[token_env]

        def request(params: dict) -> tuple:
            q = dict(fixed_params or {})
            q.update({k: v for k, v in params.items() if v is not None})
            req = urllib.request.Request(base_url + "?" + urllib.parse.urlencode(q), headers=headers)
            try:
                with urllib.request.urlopen(req, timeout=timeout) as resp:
                    return resp.status, resp.headers.get("Content-Type"), resp.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as exc:
                return exc.code, exc.headers.get("Content-Type") if exc.headers else None, exc.read().decode("utf-8", "replace")
            except (urllib.error.URLError, TimeoutError, ConnectionError) as exc:
                raise TransportError(str(exc)) from exc

        return request

    return factory


def json_body(obj) -> str:
    return json.dumps(obj, ensure_ascii=False)

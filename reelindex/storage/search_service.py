"""HTTP client for a search service's bulk API.

This module and ``reelindex.retry`` are the only library code that runs on executors. Both are pickled by
value so that executors don't need the package installed, and must not import anything else from it.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException

from reelindex.retry import ExponentialBackoff

# Takes (method, path, body) and returns (response status, response body).
Transport = Callable[[str, str, str | None], tuple[int, str]]

# Retryable statuses: timeouts, conflicts, throttling and server errors don't mean the document is invalid.
_TRY_LATER = {
    HTTPStatus.REQUEST_TIMEOUT,
    HTTPStatus.CONFLICT,
    HTTPStatus.TOO_MANY_REQUESTS,
    *range(500, 600),
}


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests to a base ``url``, opening a new connection each time to avoid stale connections."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0

    def __call__(self, method: str, path: str, body: str | None) -> tuple[int, str]:
        content_type = (
            "application/x-ndjson" if path.endswith("/_bulk") else "application/json"
        )
        request = urllib.request.Request(
            self.url.rstrip("/") + path,
            data=body and body.encode(),
            headers={"Content-Type": content_type, **self.headers},
            method=method,
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode()
        except urllib.error.HTTPError as http_error:
            return http_error.code, http_error.read().decode()
        except (OSError, HTTPException) as error:
            raise ConnectionError(f"no answer to {method} {path}") from error


@dataclass(frozen=True)
class SearchService:
    """Client for one search ``collection``. Calls retry with backoff while the service is down or overloaded."""

    transport: Transport
    collection: str
    chunk_size: int = 500
    backoff: ExponentialBackoff = ExponentialBackoff()

    def __post_init__(self) -> None:
        if self.chunk_size < 1:
            raise ValueError("a chunk holds at least one document")

    def create_if_missing(self, definition: Mapping) -> None:
        """Create the collection with the given settings and mapping if it doesn't exist."""

        def try_create() -> None:
            status, _ = self._request(
                "HEAD", f"/{self.collection}", accept=[HTTPStatus.NOT_FOUND]
            )
            if status == HTTPStatus.NOT_FOUND:
                self._request("PUT", f"/{self.collection}", json.dumps(definition))

        self.backoff.call(try_create, _is_transient_error)

    def send_chunk(self, actions: Sequence[str]) -> list[dict]:
        """Send actions, retrying until each succeeds or is permanently rejected, and return their receipts."""
        receipts, pending = [], list(actions)

        def send_pending() -> None:
            _, response_body = self._request(
                "POST", "/_bulk", "\n".join(pending) + "\n"
            )
            results = list(
                zip(
                    pending,
                    map(_parse_receipt, json.loads(response_body)["items"]),
                    strict=True,
                )
            )
            pending[:] = [
                action for action, receipt in results if receipt["status"] in _TRY_LATER
            ]
            receipts.extend(
                receipt for _, receipt in results if receipt["status"] not in _TRY_LATER
            )
            if pending:
                raise ConnectionError(f"the service put off {len(pending)} actions")

        self.backoff.call(send_pending, _is_transient_error)
        return receipts

    def _request(
        self,
        method: str,
        path: str,
        body: str | None = None,
        accept: Sequence[int] = (),
    ) -> tuple[int, str]:
        status, response_body = self.transport(method, path, body)
        if status in _TRY_LATER:
            raise ConnectionError(f"{method} {path} was put off with status {status}")
        if status >= HTTPStatus.MULTIPLE_CHOICES and status not in accept:
            raise RuntimeError(
                f"{method} {path} was refused with status {status}: {response_body}"
            )
        return status, response_body


def _parse_receipt(item: Mapping) -> dict:
    ((action, result),) = item.items()
    status = result["status"]
    is_delete = action == "delete"
    is_success = status < HTTPStatus.MULTIPLE_CHOICES or (
        is_delete and status == HTTPStatus.NOT_FOUND
    )
    error = (
        None if is_success else json.dumps(result.get("error") or {"status": status})
    )
    return {"id": result["_id"], "status": status, "error": error, "deleted": is_delete}


def _is_transient_error(error: Exception) -> bool:
    return isinstance(error, (ConnectionError, TimeoutError))

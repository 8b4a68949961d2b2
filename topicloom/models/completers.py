"""Language-model clients. Any object that implements ``connect`` can be used as a client."""

from __future__ import annotations

import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import md5
from typing import Protocol

CompleteFn = Callable[[str], list[str]]

# Health check title that any working service should be able to answer.
PROBE_TITLE = "Weather forecast"


@dataclass(frozen=True)
class Prompt:
    """Completion request settings. The title is appended to ``text`` without a separator."""

    # The tagging prompt and its sampling parameters.
    text: str = (
        "Please provide a list of related topics for the following content in descending order of relevance. "
        "No need for newlines. Separate the topics with commas."
    )
    max_tokens: int = 1000
    n: int = 1
    temperature: float = 0.8


class CompletionError(Exception):
    """Raised when a single request fails. The message is stored with the title, so it must not contain credentials."""

    def __init__(self, message: str, retry: bool = True, wait_seconds: float = 0.0):
        super().__init__(message)
        self.retry = retry
        self.wait_seconds = wait_seconds


class Completer(Protocol):
    """A lightweight, picklable client configuration. Connections and credentials are set up on the executors."""

    def connect(self, prompt: Prompt) -> CompleteFn:
        """Return a thread-safe function that maps a full prompt to the model's completions.

        ``PermissionError`` means that no request can succeed and fails the job. Other errors affect only one request.
        """


@dataclass(frozen=True)
class EchoCompleter:
    """A fake client for dry runs that returns the title's first three words, mimicking a model's messy formatting."""

    def connect(self, prompt: Prompt) -> CompleteFn:
        return lambda text: [
            ":\n\n" + ", ".join(text.removeprefix(prompt.text).split(" ", 3)[:3]) + ","
        ]


@dataclass(frozen=True)
class UnreachableCompleter:
    """A fault injection client that simulates a service outage."""

    def connect(self, prompt: Prompt) -> CompleteFn:
        def complete(text: str) -> list[str]:
            raise CompletionError("HTTP 503")

        return complete


@dataclass(frozen=True)
class FlakyCompleter:
    """An echo client with fault injection. Based on their MD5, 1/16 of titles always fail and 1/16 fail once."""

    def connect(self, prompt: Prompt) -> CompleteFn:
        echo = EchoCompleter().connect(prompt)
        failed_once = set()

        def complete(text: str) -> list[str]:
            digest = md5(text.removeprefix(prompt.text).encode()).hexdigest()
            if digest[0] == "0" or (digest[0] == "1" and digest not in failed_once):
                failed_once.add(digest)
                raise CompletionError("HTTP 500")
            return echo(text)

        return complete


@dataclass(frozen=True)
class HttpCompleter:
    """A client for a hosted model that exposes the common ``/v1/completions`` JSON API.

    The API key is read on each executor from the environment variable named by ``key_variable``, so it never appears
    in query plans, logs or tables.
    """

    url: str
    model: str
    key_variable: str | None = None
    timeout_seconds: float = 60.0

    def connect(self, prompt: Prompt) -> CompleteFn:
        api_key = (
            os.environ.get(self.key_variable, "").strip() if self.key_variable else None
        )
        if api_key == "":
            raise PermissionError(f"{self.key_variable} is not set on this executor.")
        sampling_params = {
            "max_tokens": prompt.max_tokens,
            "n": prompt.n,
            "temperature": prompt.temperature,
        }

        def complete(text: str) -> list[str]:
            body = json.dumps(
                {"model": self.model, "prompt": text, **sampling_params}
            ).encode()
            request = urllib.request.Request(
                self.url, body, {"Content-Type": "application/json"}
            )
            if api_key:
                request.add_unredirected_header("Authorization", f"Bearer {api_key}")
            try:
                with urllib.request.urlopen(
                    request, timeout=self.timeout_seconds
                ) as response:
                    return [choice["text"] for choice in json.load(response)["choices"]]
            except urllib.error.HTTPError as error:
                raise _convert_http_error(error) from None

        return complete


def _convert_http_error(error: urllib.error.HTTPError) -> Exception:
    if error.code in (401, 403):
        return PermissionError(f"The model service refused the key: HTTP {error.code}")
    delay = error.headers.get("Retry-After", "")
    retryable = error.code in (408, 429) or error.code >= 500
    return CompletionError(
        f"HTTP {error.code}",
        retry=retryable,
        wait_seconds=float(delay) if delay.isdecimal() else 0.0,
    )

"""Clients for external services, and helpers for calling them from Spark tasks."""

import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

# Serialize this module's code with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)
# An invalid API key, URL or model name, which would fail every other prompt too.
FATAL_STATUSES = (401, 403, 404)
ADVICE_OK = "ok"
ADVICE_SCHEMA = "advice string, advice_status string"

HttpReply = tuple[int | None, str | None]
TextModel = Callable[[str], str | None]
WeatherSource = Callable[[float, float], dict]


class NoAnswerError(Exception):
    """Raised when a model fails to answer a single prompt. The message becomes that row's status."""


def send_request(request: Request, timeout: float) -> HttpReply:
    """Send a request and return the HTTP status and body. Both are None if no response is received."""
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpClient:
    """HTTP client that retries with exponential backoff when the service is unreachable or overloaded."""

    timeout: float = 30.0
    attempts: int = 3
    first_pause: float = 1.0
    send: Callable[[Request, float], HttpReply] = send_request

    def __call__(self, request: Request) -> HttpReply:
        status, body = self.send(request, self.timeout)
        for retry in range(self.attempts - 1):
            if status not in RETRYABLE_STATUSES:
                break
            time.sleep(self.first_pause * 2**retry)
            status, body = self.send(request, self.timeout)
        return status, body


@dataclass(frozen=True)
class WeatherService:
    """Client for a current-weather endpoint that takes coordinates and an API key as query parameters."""

    url: str | None = None
    key: str | None = field(default=None, repr=False)
    key_parameter: str = "appid"
    client: HttpClient = HttpClient()

    def __call__(self, lat: float, lon: float) -> dict:
        """Fetch the weather and return the result as reply log columns. No request is sent without an API key."""
        if not self.key:
            return {"has_key": False, "http_status": None, "body": None}
        query = urlencode(
            {"lat": lat, "lon": lon, "units": "metric", self.key_parameter: self.key}
        )
        status, body = self.client(Request(f"{self.url}?{query}"))
        return {"has_key": True, "http_status": status, "body": body}


@dataclass(frozen=True)
class HostedModel:
    """Client for a language model served by a chat-completions endpoint.

    An unanswered prompt raises ``NoAnswerError``, which fails only that row.
    Errors that would affect every prompt, such as an invalid API key, fail the job.
    """

    url: str
    name: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    client: HttpClient = HttpClient(timeout=120.0)

    def __call__(self, prompt: str) -> str:
        payload = json.dumps(
            {"model": self.name, "messages": [{"role": "user", "content": prompt}]}
        ).encode()
        status, body = self.client(
            Request(
                self.url, payload, {"Content-Type": "application/json", **self.headers}
            )
        )
        if status in FATAL_STATUSES:
            raise RuntimeError(f"the model service answered with status {status}")
        if status != 200:
            raise NoAnswerError(
                "Service Unavailable"
                if status in RETRYABLE_STATUSES
                else "Prompt Refused"
            )
        try:
            text = json.loads(body)["choices"][0]["message"]["content"]
        except (ValueError, LookupError, TypeError):
            text = None
        if not isinstance(text, str):
            raise NoAnswerError("Unreadable Answer")
        return text


def get_model_name(model: TextModel) -> str:
    return getattr(model, "name", None) or getattr(
        model, "__name__", type(model).__name__
    )


def ask(model: TextModel, prompt: str) -> dict:
    """Call the model and return the result as a dict matching ``ADVICE_SCHEMA``."""
    try:
        advice = model(prompt)
    except NoAnswerError as error:
        return {"advice": None, "advice_status": str(error)}
    return {"advice": advice, "advice_status": ADVICE_OK if advice else "Empty Answer"}


def call_per_row(
    rows: DataFrame,
    service: Callable,
    arguments: Sequence[Column],
    result_column: str,
    result_type: str,
    *,
    tasks: int | None = None,
    threads: int = 1,
) -> DataFrame:
    """Add ``service(*arguments)`` as ``result_column``. The result is null if any argument is null.

    Calls are slow even though the rows are small, so the input is repartitioned into ``tasks`` partitions (one
    per core by default), each making up to ``threads`` concurrent calls. Write or checkpoint the result before
    reusing it, or the calls will be repeated.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)
    input_columns = [f"_argument_{index}" for index in range(len(arguments))]

    def call_service(*args):
        return None if None in args else service(*args)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            map_fn = pool.map if threads > 1 else map
            for batch in batches:
                results = map_fn(
                    call_service,
                    *(batch.column(name).to_pylist() for name in input_columns),
                )
                yield batch.drop_columns(input_columns).append_column(
                    result_column, pa.array(list(results), arrow_type)
                )

    repartitioned = rows.repartition(
        tasks or rows.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned = repartitioned.withColumns(
        dict(zip(input_columns, arguments, strict=True))
    )
    return repartitioned.mapInArrow(
        process_batches, StructType(list(rows.schema)).add(result_column, spark_type)
    )

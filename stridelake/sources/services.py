"""Calling a web service for every row of a table, from many tasks at once.

A call is repeated whenever its task is, so results should be written to a table straight away.
"""

import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, islice, starmap
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

Request = dict[str, Any]
Client = Callable[..., Any]

# The last reply to a request, or the exception in its place, and the number of attempts that it took.
_Outcome = tuple[Any, int]


@dataclass(frozen=True)
class Service:
    """A service supplied by the caller.

    Attributes:
        connect: Makes a client, once in each task; it must be picklable. The client is called with
            requests as dictionaries. It raises ``TimeoutError`` when no answer comes, and any other
            exception when the call fails.
        connections: How many tasks call at once. By default, as many as the requests have partitions.
        context: Adds columns that the client needs to the table of requests, one row for one, such
            as each employee's access token or a recorded answer.
    """

    connect: Callable[[], Client]
    connections: int | None = None
    context: Callable[[DataFrame], DataFrame] | None = None


def call_each(
    requests: DataFrame,
    service: Service,
    reply_type: str | None,
    max_attempts: int = 1,
    accept: Callable[[Any], bool] = lambda reply: True,
    withheld: Sequence[str] = (),
) -> DataFrame:
    """Call ``client(request)`` for each row, and again while it fails or its reply is not accepted.

    Requests carry the number of their ``attempt``, and all columns but the ``withheld`` ones. Adds ``error``,
    ``timed_out``, ``attempts`` and, given its type, ``reply``. A failure, or a reply of another type, affects only
    its own row.
    """
    fitted = _make_reply_validator(reply_type)

    def converse(client: Client, rows: Iterable[Request]) -> Iterator[_Outcome]:
        for request in rows:
            for attempt in range(1, max_attempts + 1):
                try:
                    reply = fitted(client({**request, "attempt": attempt}))
                    if accept(reply):
                        break
                except Exception as error:
                    reply = error
            yield reply, attempt

    return _map_requests(requests, service, reply_type, converse, withheld)


def call_in_chunks(
    requests: DataFrame,
    service: Service,
    reply_type: str,
    size: int,
    pause_seconds: float,
) -> DataFrame:
    """Call ``client(requests)`` with up to ``size`` rows at a time, once per pause over all connections together.

    With a pause there is one connection unless the service asks for more. The client returns one reply per
    request, by position, or an exception in its place. A call that raises fails its own rows only, and a reply
    of the wrong type just its row. Adds the same columns as :func:`call_each`.
    """
    if pause_seconds:
        service = replace(service, connections=service.connections or 1)
    fitted = _make_reply_validator(reply_type)
    connections = service.connections

    def converse(client: Client, rows: Iterable[Request]) -> Iterator[_Outcome]:
        for number, chunk in enumerate(batched(rows, size)):
            if pause_seconds:
                # The connections take turns: they start one pause apart, and each waits for a whole round.
                time.sleep(
                    pause_seconds
                    * (connections if number else TaskContext.get().partitionId())
                )
            answer = _call_or_exception(
                lambda asked: list(client(asked) or ()), list(chunk)
            )
            failed = isinstance(answer, Exception)
            replies = iter(() if failed else answer)
            missing = (
                answer
                if failed
                else LookupError("the answer is shorter than the request")
            )
            yield from (
                (_call_or_exception(fitted, next(replies, missing)), 1) for _ in chunk
            )

    return _map_requests(requests, service, reply_type, converse)


def _make_reply_validator(reply_type: str | None) -> Callable[[Any], Any]:
    """A function that returns a reply if it has the declared type, and otherwise raises."""
    arrow_type = reply_type and to_arrow_type(DataType.fromDDL(reply_type))

    def fitted(reply: Any) -> Any:
        if isinstance(reply, Exception):
            raise reply
        if reply_type:
            pa.array([reply], arrow_type)
            if isinstance(reply, dict) and not any(
                field.name in reply for field in arrow_type
            ):
                raise TypeError(
                    f"the reply has none of the expected fields: {reply!r:.200}"
                )
        return reply

    return fitted


def _call_or_exception(call: Callable[[Any], Any], argument: Any) -> Any:
    try:
        return call(argument)
    except Exception as error:
        return error


def _call_metadata(reply: Any, attempts: int) -> dict[str, Any]:
    if not isinstance(reply, Exception):
        return {"reply": reply, "timed_out": False, "attempts": attempts}
    error = f"{type(reply).__name__}: {reply}"
    return {
        "error": error,
        "timed_out": isinstance(reply, TimeoutError),
        "attempts": attempts,
    }


def _map_requests(
    requests: DataFrame,
    service: Service,
    reply_type: str | None,
    converse: Callable[[Client, Iterable[Request]], Iterator[_Outcome]],
    withheld: Sequence[str] = (),
) -> DataFrame:
    reply = f", reply {reply_type}" if reply_type else ""
    added = StructType.fromDDL(f"error string, timed_out boolean, attempts int{reply}")
    arrow_added = to_arrow_schema(added)
    kept = requests.columns
    connect = service.connect

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: deque[pa.RecordBatch] = deque()

        def rows() -> Iterator[Request]:
            for batch in filter(len, batches):
                waiting.append(batch)
                yield from batch.drop_columns(withheld).to_pylist()

        # A chunk may straddle two batches, so the outcomes come as one stream and are dealt out again.
        outcomes = starmap(_call_metadata, converse(connect(), rows()))
        for first in outcomes:
            batch = waiting.popleft()
            answers = pa.RecordBatch.from_pylist(
                [first, *islice(outcomes, len(batch) - 1)], arrow_added
            )
            yield pa.record_batch(
                [*batch.select(kept).columns, *answers.columns],
                [*kept, *arrow_added.names],
            )

    prepared = service.context(requests) if service.context else requests
    if service.connections:
        prepared = prepared.repartition(service.connections)
    return prepared.mapInArrow(run, StructType([*requests.schema, *added]))

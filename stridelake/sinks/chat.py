"""Sink that posts messages to a chat channel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.sources.services import Request, Service, call_each


def send_messages(
    posts: DataFrame,
    key: Sequence[str],
    sender: Service,
    channel: str,
    username: str | None = None,
) -> DataFrame:
    """Call the sender once per row, and add the ``outcome`` ('sent' or 'refused') and ``error`` columns.

    The client receives the row's ``key`` columns, ``message``, ``channel`` and ``username``, and raises to reject it.
    A retried task resends its messages, so a client that must avoid duplicates should deduplicate on the row's key.
    """
    requests_df = posts.withColumns(
        {"channel": F.lit(channel), "username": F.lit(username).cast("string")}
    )
    responses_df = call_each(
        requests_df,
        sender,
        reply_type=None,
        withheld=posts.drop(*key, "message").columns,
    )
    outcome = F.when(F.col("error").isNull(), "sent").otherwise("refused")
    return responses_df.select(
        *posts.columns, "channel", outcome.alias("outcome"), "error"
    )


def dry_run_sender(max_length: int | None = None) -> Service:
    """Return a no-op sender that rejects messages longer than ``max_length`` code points."""

    def client(request: Request) -> None:
        if max_length is not None and len(request["message"]) > max_length:
            raise ValueError(f"longer than {max_length} characters")

    return Service(lambda: client)

"""Test that results are unchanged when shuffle output is lost and recomputed, as after an executor failure."""

import random
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from stridelake.llm import queries
from stridelake.llm.weights import BROADCAST_NGRAMS_CONF
from stridelake.session import session_settings
from tests.llm.corpus import sorted_rows

# Simulate large tables: joins shuffle both sides and most n-grams are not broadcast.
SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_NGRAMS_CONF: "1000",
}


@contextmanager
def inject_shuffle_loss(spark: SparkSession) -> Iterator[list[int]]:
    """Unregister one map output of each new shuffle at a random time. Yield the affected shuffle IDs."""
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    shuffle_server_id = context.env().blockManager().shuffleServerId()
    baseline_shuffle_id = context.newShuffleId()
    rng = random.Random(1)
    affected_shuffles = []
    stop_event = threading.Event()

    def remove_map_outputs() -> None:
        while not stop_event.wait(rng.uniform(0, 0.06)):
            for shuffle_id in map(
                int, tracker.shuffleStatuses().keys().mkString(" ").split()
            ):
                if (
                    shuffle_id > baseline_shuffle_id
                    and shuffle_id not in affected_shuffles
                    and tracker.getNumAvailableOutputs(shuffle_id)
                ):
                    status = tracker.shuffleStatuses().get(shuffle_id)
                    if status.isDefined():
                        status.get().removeMapOutput(0, shuffle_server_id)
                        tracker.incrementEpoch()
                        affected_shuffles.append(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(remove_map_outputs)
        try:
            yield affected_shuffles
        finally:
            stop_event.set()
        future.result()


def approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


@pytest.mark.parametrize(
    "query",
    [corpus_pipeline.run, queries.perplexity_quality],
    ids=["pipeline", "perplexity"],
)
def test_results_are_unchanged_after_shuffle_loss(spark, sample_dir, query):
    with session_settings(spark, SHUFFLE_SETTINGS):
        expected = sorted_rows(query(spark, sample_dir))
        with inject_shuffle_loss(spark) as affected_shuffles:
            actual = sorted_rows(query(spark, sample_dir))
    assert len(affected_shuffles) >= 5
    assert actual == [tuple(map(approx_if_float, row)) for row in expected]

"""Streaming job that upserts raw result lines into the games table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from courtcast.plans.results import GAMES, merge_feed
from courtcast.sources.namespace import Namespace
from courtcast.streaming.runtime import foreach_batch_writer


def maintain_games(feed: DataFrame, namespace: Namespace) -> DataStreamWriter:
    """Merge each micro-batch of feed lines into the table initialized by ``store_games``.

    ``merge_feed`` keeps the latest line per game and quarantines each invalid line once, even with
    out-of-order or duplicate delivery, so the stream can be stateless.
    """
    return foreach_batch_writer(
        feed, namespace, GAMES, lambda batch_df, _: merge_feed(namespace, batch_df)
    )

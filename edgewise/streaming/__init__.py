"""Structured Streaming jobs: the ingest of landing edge files, and components kept up to date."""

from edgewise.streaming.components import ComponentBatchWriter, run_component_stream, streamed_components
from edgewise.streaming.feed import (
    FEED_SCHEMA,
    FeedBatchWriter,
    ingested_edges,
    quarantined_lines,
    read_feed_stream,
    run_feed_ingest,
    streamed_degree_distribution,
)

__all__ = [
    "ComponentBatchWriter",
    "FEED_SCHEMA",
    "FeedBatchWriter",
    "ingested_edges",
    "quarantined_lines",
    "read_feed_stream",
    "run_component_stream",
    "run_feed_ingest",
    "streamed_components",
    "streamed_degree_distribution",
]

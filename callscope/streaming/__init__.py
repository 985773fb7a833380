"""Structured Streaming jobs over arriving contact rows, feed lines and scores."""

from callscope.streaming.jobs import (
    call_sessions, stream_campaign_conversion, stream_category_frequencies, stream_confusion_counts, stream_ingest_feed,
    stream_quality_counts, stream_score_contacts, stream_upsert_contacts)

__all__ = [
    "call_sessions", "stream_campaign_conversion", "stream_category_frequencies", "stream_confusion_counts", "stream_ingest_feed",
    "stream_quality_counts", "stream_score_contacts", "stream_upsert_contacts",
]

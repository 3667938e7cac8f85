"""Structured Streaming versions of the event features and the delinquency label."""

from loanlens.streaming.jobs import delinquency_label_stream, event_features_stream, stream_source_path

__all__ = ["delinquency_label_stream", "event_features_stream", "stream_source_path"]

"""Spark batch and streaming jobs that compute flood risk from rain gauges and tide tables."""

from raintide.config import FeedScope, ScoringRule
from raintide.session import build_session

__all__ = ["FeedScope", "ScoringRule", "build_session"]

"""Extraction, reporting and analytics for a help desk's shared mailbox, on Apache Spark."""

from mailtally.settings import EXAMPLE_DESK, Settings

__all__ = ["EXAMPLE_DESK", "Settings"]

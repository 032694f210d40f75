"""A data warehouse for issue trackers, built on PySpark."""

from ticketloom.session import build_session
from ticketloom.sources.tracker import Tracker

__all__ = ["Tracker", "build_session"]

"""Count JSON messages by key and deliver the results to queues, topics, archives and tables."""

from tallyflow.folders import Folder
from tallyflow.session import build_session
from tallyflow.streaming.stages import catch_up, run_live

__all__ = ["Folder", "build_session", "catch_up", "run_live"]

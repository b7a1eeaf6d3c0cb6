"""Expressions over job status documents and pod events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STATUS_SHAPE = "struct<status:struct<applicationState:struct<state:string>>>"

# The application states that decide a job; every other state keeps it waiting.
TERMINAL_STATES = ("COMPLETED", "FAILED")


def application_state(text: str | Column = "text") -> Column:
    """``status.applicationState.state`` of a JSON document, '' if unknown.

    Null, malformed or truncated text, text after the document and documents
    without that path all give the empty string.
    """
    t = F.col(text) if isinstance(text, str) else text
    # Read as a list, text after the document makes it longer or malformed.
    parsed = F.from_json(F.concat(F.lit("["), t, F.lit("]")), f"array<{_STATUS_SHAPE}>", {"allowSingleQuotes": "false"})
    state = F.when(F.size(parsed) == 1, F.get(parsed, 0)["status"]["applicationState"]["state"])
    return F.coalesce(state, F.lit(""))


def is_terminal(state: Column) -> Column:
    return state.isin(*TERMINAL_STATES)


def pod_phase(obj: str = "object") -> Column:
    return F.col(obj)["status"]["phase"]


def counted_pod_event() -> Column:
    """ADDED or MODIFIED events that carry a phase."""
    return F.col("type").isin("ADDED", "MODIFIED") & pod_phase().isNotNull()

"""Reference SQL kept beside the operators, for comparing results in tests.

Each ``.sql`` file states, in DuckDB SQL over views named after the tables,
what the operator of the same name returns with its default parameters.
"""

from __future__ import annotations

import pathlib

_ROOT = pathlib.Path(__file__).parent

# A stream that has read all files returns what the batch job does; its list has no positions.
STREAMED = {
    "stream_unread_messages": "SELECT * FROM ({unread_messages})",
    "stream_active_conversations": "SELECT * EXCLUDE (position) FROM ({active_conversations})",
}


def all_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    found = {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
    return found | {name: sql.format(**found) for name, sql in STREAMED.items()}

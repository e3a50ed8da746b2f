"""DuckDB SQL stating what queries return, used to test the Spark jobs.

* ``plans/sql/<name>.sql``: component queries over the raw tables;
* ``plans/call_sql/call_table.sql``: the whole 64-column call table;
* ``operators/sql/<name>.sql``: reports over the call table, read as the
  view ``call_level``.

``reference_sql(name)`` returns one self-contained statement over the raw
tables (registered as views under their own names) with the default
build parameters; report statements get the call table as a CTE. A name
between @ signs in a statement stands for the statement of that name.
"""

from __future__ import annotations

import re
from importlib import resources


def _folder(package: str, sub: str):
    return resources.files(package).joinpath(sub)


def _names(package: str, sub: str) -> list[str]:
    return sorted(p.name[:-4] for p in _folder(package, sub).iterdir() if p.name.endswith(".sql"))


def _read(package: str, sub: str, name: str) -> str:
    text = _folder(package, sub).joinpath(f"{name}.sql").read_text()
    return re.sub(r"@(\w+)@", lambda m: f"(\n{_read(package, sub, m[1])})", text)


def component_names() -> list[str]:
    return _names("callscope.plans", "sql")


def report_names() -> list[str]:
    return _names("callscope.operators", "sql")


def call_table_sql() -> str:
    return _folder("callscope.plans", "call_sql").joinpath("call_table.sql").read_text()


def report_body(name: str) -> str:
    """The report statement over the view ``call_level``."""
    return _read("callscope.operators", "sql", name)


# Streaming jobs whose final state equals a batch component.
STREAM_EQUIVALENTS = {
    "view_flags_stream": "view_flags",
    "pitch_lists_stream": "call_pitch_lists",
    "sales_stream_upsert": "call_points_gcv",
}


def rank_stream_sql() -> str:
    """Final state of the ranking stream: recommendations and scores per call."""
    recs = reference_sql("call_recommendations")
    scores = reference_sql("rank_scores")
    return (f"SELECT r.*, s.* EXCLUDE (call_id)\nFROM (\n{recs}\n) AS r\n"
            f"JOIN (\n{scores}\n) AS s ON r.call_id = s.call_id")


def reference_sql(name: str) -> str:
    if name in STREAM_EQUIVALENTS:
        return reference_sql(STREAM_EQUIVALENTS[name])
    if name == "rank_outputs_stream_latest":
        return rank_stream_sql()
    if name in component_names():
        return _read("callscope.plans", "sql", name)
    return (f"WITH call_level AS (\n{call_table_sql()}\n)\n"
            f"SELECT * FROM (\n{report_body(name)}\n) AS result")


def reference_names() -> list[str]:
    return sorted(set(component_names()) | set(report_names()) | set(STREAM_EQUIVALENTS)
                  | {"rank_outputs_stream_latest"})

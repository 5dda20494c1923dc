"""DuckDB statements that state what the trip queries return.

Each `<name>.sql` file computes one query's result directly over the raw tables
(`trip_records`, `taxi_zones`, `job_runs`, `alerts`, `file_manifest`), so the
Spark jobs can be checked against an independent engine.  Shared common table
expressions may be referred to by name: `passing` (`passing_trips.sql`, raw
rows that pass the distance and completeness rules, with every raw column),
`kept` (`kept_trips.sql`, those also inside the pickup-date range), `processed`
(`processed_trips.sql`, the published processed columns) and `current_runs`
(`current_runs.sql`, each job run as its latest observation) and `decoded`
(`decoded_alerts.sql`, every notification decoded), `drift`
(`column_drift.sql`, listed files' columns against the raw contract) and `audit`
(`file_audit.sql`, each listed file's usability); `statement` adds the ones a
query uses.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent

# Shared expressions in dependency order: name, file, names it refers to.
_SHARED = [("passing", "passing_trips", ()), ("kept", "kept_trips", ("passing",)),
           ("processed", "processed_trips", ("kept",)),
           ("current_runs", "current_runs", ()), ("decoded", "decoded_alerts", ()),
           ("drift", "column_drift", ()), ("audit", "file_audit", ("drift",))]
_SHARED_FILES = {f for _, f, _ in _SHARED}
_DEFINES = {f: cte for cte, f, _ in _SHARED}


def _body(stem: str) -> str:
    text = (_HERE / f"{stem}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def statement(name: str) -> str:
    """The full DuckDB statement of query `name`."""
    stem = "processed_trips" if name == "process_trips" else name
    return with_shared(_body(stem), stem)


def with_shared(query: str, stem: str = "") -> str:
    """`query` with the shared expressions it refers to; `stem` names its own file, if it has one."""
    query = query.strip()
    needed: set[str] = set()
    for cte, _, deps in reversed(_SHARED):
        if cte != _DEFINES.get(stem, "") and (re.search(rf"\b{cte}\b", query) or cte in needed):
            needed.add(cte)
            needed.update(deps)
    ctes = [f"{cte} AS (\n{_body(f)}\n)" for cte, f, _ in _SHARED if cte in needed]
    if not ctes:
        return query
    if query[:4].upper() == "WITH":
        return "WITH " + ",\n".join(ctes) + ",\n" + query[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + query


# Queries whose result is stated by a statement under another name: streaming
# jobs end with the rows of their batch counterpart.
SAME_RESULT = {
    "streaming_trip_matrix": "trip_matrix",
    "streaming_run_date_audit": "backfill_run_dates",
    "streaming_latest_run": "latest_run",
    "streaming_decode_alerts": "decode_alerts",
}


def oracle_queries() -> dict[str, str]:
    """Every available statement, keyed by query name."""
    names = sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _SHARED_FILES)
    out = {n: statement(n) for n in names}
    out["process_trips"] = statement("process_trips")
    for query, stem in SAME_RESULT.items():
        out[query] = statement(stem)
    return out

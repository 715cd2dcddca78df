"""DuckDB SQL stating what some jobs return, used by the tests as a second engine.

Each statement runs over the input tables registered as views under their
own names (book_records, staged_lines, ...). The files sit in
``operators/sql`` beside the operators they check; shared common table
expressions (the star schema, the decade roll-up) live in files whose names
start with an underscore and are spliced into the statements that use them.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).parent / "operators" / "sql"


def _load() -> dict[str, str]:
    parts = {p.stem.lstrip("_"): p.read_text().strip() for p in _SQL.glob("_*.sql")}
    out = {}
    for p in sorted(_SQL.glob("[!_]*.sql")):
        text = p.read_text()
        for name, body in parts.items():
            text = text.replace("{" + name + "}", body)
        out[p.stem] = text
    return out


ORACLE_SQL: dict[str, str] = _load()

"""Reference SQL for the read jobs, kept as ``.sql`` files beside the operators.

Each file states, in plain SQL over the tables registered as views under their own
names, what one job returns.  Files whose text starts with ',' continue the shared
``counted_plays.sql`` prefix (distinct plays of existing songs by consumers).
"""

from __future__ import annotations

from importlib import resources

PLAYS_PREFIX = "counted_plays"


def _read(name: str) -> str:
    return resources.files("encore.operators").joinpath("sql", f"{name}.sql").read_text()


def reference_sql() -> dict[str, str]:
    """Job name -> complete SQL text."""
    prefix = "\n".join(line for line in _read(PLAYS_PREFIX).splitlines() if not line.startswith("--"))
    out = {}
    for entry in resources.files("encore.operators").joinpath("sql").iterdir():
        name = entry.name.removesuffix(".sql")
        if not entry.name.endswith(".sql") or name == PLAYS_PREFIX:
            continue
        text = entry.read_text().strip()
        uses_plays = text.startswith(",") or "FROM plays" in text or "JOIN plays" in text
        out[name] = prefix + "\n" + text if uses_plays else text
    return out

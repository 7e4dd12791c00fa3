"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` computes the job's result over the project tables
registered as views under their own names. A first line ``-- @include X``
prefixes the statement with ``WITH`` and the shared common table
expressions of ``_X.sql``. The tests run these files and compare.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def load(job: str) -> str:
    """The complete SQL statement for ``job``."""
    body = _text(f"{job}.sql")
    first, _, rest = body.partition("\n")
    if first.startswith("-- @include "):
        fragment = _text(f"_{first.split()[-1]}.sql").rstrip()
        return f"WITH {fragment}\n{rest}"
    return body


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))

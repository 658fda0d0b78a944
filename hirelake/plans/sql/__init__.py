"""DuckDB statements that state what each query returns, for tests.

Each ``<query>.sql`` computes the query's rows with plain SQL over the input
tables registered as views under their own names; ``${name}`` marks a
parameter. Files whose names start with ``_`` are shared fragments, filled
in wherever ``${fragment}`` names them.
"""

from __future__ import annotations

import string
from importlib import resources


def _files():
    return resources.files(__name__).iterdir()


def available() -> list[str]:
    """Names of the queries that have a statement."""
    return sorted(
        p.name[:-4] for p in _files() if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def _fragments(params: dict[str, str]) -> dict[str, str]:
    out = {}
    for p in _files():
        if p.name.startswith("_") and p.name.endswith(".sql"):
            out[p.name[1:-4]] = string.Template(p.read_text()).safe_substitute(params)
    return out


def load(name: str, **params: object) -> str:
    """The statement for ``name`` with its parameters and fragments filled in."""
    values = {k: str(v) for k, v in params.items()}
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return string.Template(text).substitute({**_fragments(values), **values})

"""DuckDB SQL stating what each query returns, written directly from its definition.

Each ``NAME.sql`` reads the input tables as views under their own names.  A file may use
the result of another query by its name; :func:`reference_sql` then puts that query's
SQL in front as a common table expression, so every returned statement stands alone.
The statements are the independent form the Spark jobs are tested against: they pair
rows the plain way (``list_contains`` joins, per-month repetition, distinct counts) that
the Spark jobs avoid at scale.
"""

from __future__ import annotations

import re
from importlib import resources


def _raw() -> dict[str, str]:
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8").strip().rstrip(";")
    return out


def _deps(name: str, raw: dict[str, str]) -> list[str]:
    text = re.sub(r"--[^\n]*", "", raw[name])
    return [other for other in raw if other != name and re.search(rf"\b{other}\b", text)]


def reference_sql() -> dict[str, str]:
    """Self-contained SQL for every ``NAME.sql`` in this folder, keyed by ``NAME``."""
    raw = _raw()
    out = {}
    for name in sorted(raw):
        order: list[str] = []

        def visit(n: str, seen: tuple[str, ...] = ()) -> None:
            for d in _deps(n, raw):
                if d not in order and d not in seen:
                    visit(d, seen + (n,))
            if n not in order:
                order.append(n)

        visit(name)
        ctes = [f"{d} AS (\n{raw[d]}\n)" for d in order if d != name]
        out[name] = (f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{raw[name]}\n) AS q" if ctes else raw[name])
    return out

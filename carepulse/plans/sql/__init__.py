"""Independent SQL statements of the deterministic queries.

Each ``<name>.sql`` file states one query in plain SQL over the landed
tables (registered as views under their own names) and names the other
statements it builds on in a first ``-- needs:`` line. ``statement(name)``
assembles a single self-contained statement with those as common table
expressions. The statements are written for DuckDB and serve to check the
Spark jobs against a second engine.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def _load(name: str) -> tuple[list[str], str]:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read()
    needs: list[str] = []
    lines = text.splitlines()
    if lines and lines[0].startswith("-- needs:"):
        needs = [n.strip() for n in lines[0][len("-- needs:") :].split(",") if n.strip()]
        text = "\n".join(lines[1:])
    return needs, text.strip().rstrip(";")


def names() -> list[str]:
    """Every query that has a statement."""
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql") and not f.startswith("_"))


def statement(name: str) -> str:
    """The self-contained SQL of ``name``, its prerequisites inlined as WITH clauses."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _load(n)[0]:
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _load(name)[1]
    if not order:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_load(n)[1]}\n)" for n in order)
    if body.startswith("WITH "):
        return f"WITH {ctes},\n{body.removeprefix('WITH ')}"
    return f"WITH {ctes}\n{body}"

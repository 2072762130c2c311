"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<name>.sql`` file beside this module states in plain SQL (DuckDB
dialect) what the job of that name returns, over the input tables as views
under their own names. A file may start with ``-- needs: a, b``: it then reads
those other statements as if they were tables, and ``reference_sql`` inlines
them as common table expressions.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

HERE = Path(__file__).parent


@cache
def _read(name: str) -> tuple[tuple[str, ...], str]:
    text = (HERE / f"{name}.sql").read_text()
    needs: tuple[str, ...] = ()
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs = tuple(n.strip() for n in line[len("-- needs:"):].split(",") if n.strip())
    return needs, text


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The statement for ``name`` with everything it needs inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _read(n)[0]:
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_read(n)[1]}\n)" for n in order[:-1]]
    body = _read(name)[1]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f",\n__result AS (\n{body}\n)\nSELECT * FROM __result"

"""Reference statements: DuckDB SQL stating what a job returns, used to test the Spark plans.

Each ``<job>.sql`` file lies beside the module holding the job (``planktide/jobs`` or
``planktide/streaming``) and reads the raw tables as views named after them. The SQL
is written independently of the Spark plan. A file may use other jobs' results as
relations by naming them on its first line, ``-- uses: a, b``; ``reference_sql``
then defines those relations in a ``WITH`` clause, so the statement it returns reads
only the raw tables.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = (Path(__file__).parent / "jobs", Path(__file__).parent / "streaming")
_USES = "-- uses:"


def _file(name: str) -> Path:
    for folder in _FOLDERS:
        p = folder / f"{name}.sql"
        if p.exists():
            return p
    raise KeyError(f"no reference statement for {name}")


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith(_USES):
            return [n.strip() for n in line[len(_USES):].split(",") if n.strip()]
        if line.strip() and not line.startswith("--"):
            break
    return []


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def reference_sql(name: str) -> str:
    """Stand-alone DuckDB statement for job ``name`` over the raw tables."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_file(n).read_text()):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _strip_comments(_file(name).read_text())
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_strip_comments(_file(dep).read_text())}\n)" for dep in order)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def _strip_comments(text: str) -> str:
    """The statement without its leading comment lines."""
    lines = text.strip().splitlines()
    while lines and lines[0].startswith("--"):
        lines.pop(0)
    return "\n".join(lines).strip()

"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file beside the code it checks holds one statement over
the landed tables, registered as views under their names. A file may start
with ``-- uses: a, b`` to prepend the common table expressions of fragment
files ``a.sql`` and ``b.sql`` (names starting with an underscore).
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [x.strip() for x in first[len("-- uses:"):].split(",") if x.strip()]
    return []


def _fragments(name: str, files: dict[str, Path], seen: list[str]) -> list[str]:
    for dep in _uses(files[name].read_text()):
        if dep not in seen:
            _fragments(dep, files, seen)
            seen.append(dep)
    return seen


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.startswith("-- uses:")]
    return "\n".join(lines).strip().rstrip(";")


def statement(name: str) -> str:
    """The full SQL of query ``name`` with its fragments inlined."""
    files = _files()
    deps = _fragments(name, files, [])
    body = _body(files[name].read_text())
    if not deps:
        return body
    ctes = ",\n".join(_body(files[d].read_text()) for d in deps)
    starts_select = body.lstrip().upper().startswith(("SELECT", "("))
    return f"WITH {ctes}\n{body}" if starts_select else f"WITH {ctes},\n{body}"


def oracle_statements() -> dict[str, str]:
    """SQL per query name, for every query that has a reference statement."""
    return {name: statement(name) for name in sorted(_files()) if not name.startswith("_")}

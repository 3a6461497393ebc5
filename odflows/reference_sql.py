"""DuckDB reference SQL for the queries whose result plain SQL can state.

Each statement lives in a `.sql` file beside the code of its query and runs
over the landed tables registered as views under their table names. A file
built on other queries' results names them on a line `-- inputs: a, b`; those
results are then available to it as common table expressions of the same
names, each from its own file.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_INPUTS = re.compile(r"^--\s*inputs:\s*(.+)$", re.MULTILINE)


def _sources() -> dict[str, str]:
    return {path.stem: path.read_text(encoding="utf-8").strip().rstrip(";")
            for path in sorted(_ROOT.rglob("*.sql"))}


def _compose(name: str, sources: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"reference SQL inputs form a cycle: {' -> '.join(seen + (name,))}")
    text = sources[name]
    found = _INPUTS.search(text)
    if not found:
        return text
    inputs = [n.strip() for n in found.group(1).split(",") if n.strip()]
    ctes = ",\n".join(f"{n} AS (\n{_compose(n, sources, seen + (name,))}\n)" for n in inputs)
    return f"WITH {ctes}\nSELECT * FROM (\n{text}\n)"


def all_queries() -> dict[str, str]:
    """Query name to complete SQL text, for every `*.sql` file in the package."""
    sources = _sources()
    return {name: _compose(name, sources) for name in sources}

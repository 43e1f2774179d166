"""Reference implementations of the jobs in plain DuckDB SQL over the source tables.

Each `sql/<name>.sql` next to a job holds one SELECT. An optional first line `-- uses: a, b` declares the other
SQL files it references as tables. The tests compare each job's output with the result of its reference query.
"""

from collections.abc import Mapping
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


def load_definitions(root: Path = Path(__file__).parent) -> dict[str, str]:
    """Return the contents of every SQL file under `root`, keyed by file stem."""
    return {path.stem: path.read_text(encoding="utf-8") for path in root.rglob("*.sql")}


def build_statement(name: str, definitions: Mapping[str, str]) -> str:
    """Build a self-contained SQL statement for `name`, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{definitions[cte_name]})"
        for cte_name in _resolve_dependencies(name, definitions)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, definitions: Mapping[str, str]) -> list[str]:
    first_line = definitions[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(USES_DIRECTIVE).split(",")
        if first_line.startswith(USES_DIRECTIVE)
        else []
    )
    all_deps = [
        dep
        for direct_dep in direct_deps
        for dep in _resolve_dependencies(direct_dep.strip(), definitions)
    ]
    return list(dict.fromkeys([*all_deps, name]))

"""Reference implementations of the plans in plain DuckDB SQL, not intended to scale.

`<plan>.sql` reads each input table through a view of the same name. The test suite compares its
result with the Spark plan of the same name. Shared CTEs live in `steps/`; a file declares its
dependencies on its first line as `-- uses: step, step`.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def list_sql_plans() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(plan: str) -> str:
    """Build a self-contained SELECT for `plan`, or for a shared CTE given as `steps/<name>`."""
    ctes: dict[str, str] = {}
    body = _load(_SQL_DIR / f"{plan}.sql", ctes)
    if not ctes:
        return body
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})"


def _load(path: Path, ctes: dict[str, str]) -> str:
    """Return a file's SQL body and recursively add the CTEs it uses to `ctes` in dependency order."""
    sql = path.read_text(encoding="utf-8")
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    header, _, sql = sql.partition("\n")
    for name in header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
        if name not in ctes:
            ctes[name] = _load(_SQL_DIR / "steps" / f"{name}.sql", ctes)
    return sql

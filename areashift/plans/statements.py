"""Load the plain SQL equivalents of the queries, written in the DuckDB dialect.

Statements reference raw tables by name. A statement can also depend on the results of other statements,
declared with a ``-- uses: a, b`` directive.
"""

from collections.abc import Iterable
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


class SqlStatementLoader:
    """Load ``.sql`` files from this package and any ``extra_dirs``, keyed by file stem."""

    def __init__(self, extra_dirs: Iterable[Path] = ()) -> None:
        sql_dirs = [Path(__file__).parent, *extra_dirs]
        self._texts = {
            path.stem: path.read_text("utf-8")
            for sql_dir in sql_dirs
            for path in sql_dir.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def text(self, name: str) -> str:
        return self._texts[name]

    def prerequisites(self, name: str) -> list[str]:
        """Return the statement's transitive dependencies in topological order."""
        directives = [
            line.removeprefix(_USES_DIRECTIVE)
            for line in self._texts[name].splitlines()
            if line.startswith(_USES_DIRECTIVE)
        ]
        direct_deps = [dep.strip() for line in directives for dep in line.split(",")]
        return list(
            dict.fromkeys(
                statement
                for dep in direct_deps
                for statement in [*self.prerequisites(dep), dep]
            )
        )

    def standalone(self, name: str) -> str:
        """Return the statement with its dependencies inlined as CTEs, so it only requires the raw tables."""
        ctes = (
            f"{cte_name} AS MATERIALIZED (\n{self._texts[cte_name]})"
            for cte_name in [*self.prerequisites(name), name]
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

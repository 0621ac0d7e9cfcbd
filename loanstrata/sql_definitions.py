"""Reference SQL implementations of the queries, written for DuckDB and used to test their results.

Each package keeps them in its `sql` folder, one file per result. A file may select from others by
declaring them as dependencies in a line like `-- uses: silver_clean, bronze_upsert`. An entry `a on b`
defines `a_on_b`, which evaluates `a` with `b` substituted for the bronze table.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlDefinitions:
    """Registry of the SQL files in this library and in the packages under any additional folders."""

    def __init__(self, *folders: Path) -> None:
        roots = (Path(__file__).parent, *folders)
        self._texts = {
            file.stem: file.read_text("utf-8")
            for root in roots
            for file in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained statement over the input tables, with each dependency as a CTE."""
        return (
            "WITH "
            + ",\n".join(map(self._subquery, self._in_order_of_use(name)))
            + f"\nSELECT * FROM {name}"
        )

    def _in_order_of_use(self, entry: str) -> list[str]:
        name, _, bronze = entry.partition(" on ")
        declared_deps = [
            dep
            for line in _USES_PATTERN.findall(self._texts[name])
            for dep in line.split(", ")
        ]
        direct_deps = [bronze] if bronze else declared_deps
        return list(
            dict.fromkeys(
                [
                    *(
                        subdep
                        for dep in direct_deps
                        for subdep in self._in_order_of_use(dep)
                    ),
                    entry,
                ]
            )
        )

    def _subquery(self, entry: str) -> str:
        name, _, bronze = entry.partition(" on ")
        if not bronze:
            return f"{name} AS (\n{self._texts[name]})"
        return f"{name}_on_{bronze} AS (WITH loans_raw AS (FROM {bronze}) FROM ({self.statement(name)}))"

"""Reference SQL definitions, in DuckDB's dialect, that the jobs are tested against.

Each is in the ``sql`` folder next to its job and is written for clarity, not for scale. A file can
declare dependencies on others with a line such as ``-- uses: first, second``.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlDefinitions:
    """SQL definitions loaded from this package and any extra folders."""

    def __init__(self, *extra_folders: Path):
        folders = [Path(__file__).parent, *extra_folders]
        self._texts = {
            path.stem: path.read_text(encoding="utf-8")
            for folder in folders
            for path in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a standalone query over the input tables, with dependencies inlined as CTEs."""
        ctes = [
            f"{dep} AS (\n{self._texts[dep]})"
            for dep in dict.fromkeys(self._needs(name))
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    def _needs(self, name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(self._texts[name])
            for dep in line.split(", ")
        ]
        return [
            *[dep for direct_dep in direct_deps for dep in self._needs(direct_dep)],
            name,
        ]

"""Independent reference implementations of the queries, as DuckDB SQL over the input tables.

`sql/<name>.sql` defines a query. Its `-- with: a, b` line lists, in order, the files in
`sql/shared` whose CTEs it depends on. The tests compare each query with its reference SQL.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def list_queries(folder: Path = SQL_FOLDER) -> list[str]:
    return sorted(path.stem for path in folder.glob("*.sql"))


def load_query_sql(name: str, folder: Path = SQL_FOLDER) -> str:
    """Return a query's SQL as one self-contained statement, including its shared CTEs."""
    body = _read(folder / f"{name}.sql")
    directive = re.search(r"^-- with: (.+)$", body, re.MULTILINE)
    if not directive:
        return body
    cte_paths = {
        path.stem: path
        for root in (SQL_FOLDER, folder)
        for path in root.glob("shared/*.sql")
    }
    ctes = ",\n".join(_read(cte_paths[stem]) for stem in directive[1].split(", "))
    return f"WITH\n{ctes}\nSELECT * FROM (\n{body}\n)"


def _read(path: Path) -> str:
    return path.read_text(encoding="utf-8").strip()

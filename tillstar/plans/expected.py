"""Expected query results, defined by independent reference SQL for DuckDB.

The statements favour clarity and correctness over performance. They read the extracts as views
named after their tables, and may use the CTEs in ``sql/shared``.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent / "sql"

# (Sale cutoff, rental cutoff) for each source snapshot, by CTE prefix: all extracts, as of the last
# load, midway between the last load and the run date, and with the rental feed lagging.
_CUTOFFS_BY_PREFIX = {
    "": ("infinity", "infinity"),
    "earlier_": ("2024-12-22", "2024-12-22"),
    "midway_": ("2024-12-27", "2024-12-27"),
    "lagging_": ("2024-12-31", "2024-12-22"),
}


def with_shared_definitions(statement: str) -> str:
    """Wrap ``statement`` in a complete query that defines the shared CTEs."""
    template = Template((_SQL_DIR / "shared" / "source_state.sql").read_text())
    ctes = [
        (_SQL_DIR / "shared" / "feeds.sql").read_text(),
        *(
            template.substitute(era=prefix, cutoff=cutoffs[0], rentals=cutoffs[1])
            for prefix, cutoffs in _CUTOFFS_BY_PREFIX.items()
        ),
        (_SQL_DIR / "shared" / "changes.sql").read_text(),
        (_SQL_DIR / "shared" / "inherited.sql").read_text(),
    ]
    return "WITH RECURSIVE\n" + ",\n".join(ctes) + f"SELECT * FROM (\n{statement})"


def expected_sql() -> dict[str, str]:
    """Return reference SQL by query name, covering each query's full result."""
    return load_statements(_SQL_DIR)


def expected_sql_without_keys() -> dict[str, str]:
    """Return reference SQL by query name, omitting surrogate keys as their values are arbitrary."""
    return load_statements(_SQL_DIR / "without_keys")


def load_statements(sql_dir: Path) -> dict[str, str]:
    """Load the ``.sql`` files in ``sql_dir`` with the shared CTEs added, keyed by file stem."""
    files = sorted(sql_dir.glob("*.sql"))
    return {file.stem: with_shared_definitions(file.read_text()) for file in files}

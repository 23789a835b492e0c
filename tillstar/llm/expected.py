"""Brute-force DuckDB reference SQL that defines the expected results of the corpus queries."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def load_expected_sql() -> dict[str, str]:
    """Load the reference SQL for each query's full result, keyed by query name."""
    return {file.stem: file.read_text("utf-8") for file in _SQL_DIR.glob("*.sql")}


def load_expected_sql_without_models() -> dict[str, str]:
    """Load reference SQL by query name for columns independent of trained models and signatures."""
    return {
        file.stem: file.read_text("utf-8")
        for file in _SQL_DIR.glob("without_models/*.sql")
    }

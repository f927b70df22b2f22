"""The queries' results as stated in DuckDB's SQL, for checking one engine against another.

The statements expect a view for each table of the data folder, under the table's name.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_VIEWS_NAME = "shared_views"


def list_statement_names() -> list[str]:
    """The queries that have a statement."""
    names = {path.name.removesuffix(".sql") for path in _SQL_DIR.iterdir()}
    return sorted(names - {_SHARED_VIEWS_NAME})


def statement(name: str) -> str:
    """One self-contained SELECT that gives the result of the query of that name."""
    shared, body = (
        (_SQL_DIR / f"{part}.sql").read_text("utf-8")
        for part in (_SHARED_VIEWS_NAME, name)
    )
    return f"{shared}SELECT * FROM (\n{body})"

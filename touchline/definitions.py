"""Reference SQL definitions of the job outputs.

Each package's ``sql`` folder holds one DuckDB query per job that can be expressed in SQL. The queries
favour clear correctness over speed, and the tests validate the Spark jobs against them.
"""

from importlib import resources


def load_sql_definitions() -> dict[str, str]:
    """Return the reference SQL queries keyed by job name."""
    folders = (package / "sql" for package in resources.files(__package__).iterdir())
    files = (file for folder in folders if folder.is_dir() for file in folder.iterdir())
    return dict(
        sorted(
            (file.name.removesuffix(".sql"), file.read_text(encoding="utf-8"))
            for file in files
        )
    )

"""Reference SQL kept beside the code it checks.

Some jobs have an independent statement of their result in plain SQL over the
landed tables, registered as views under their table names. The files sit next
to the module that computes the job, named for what they compute, and the
tests compare each job with its file using DuckDB.
"""

from __future__ import annotations

from importlib import resources


def load(package: str, name: str) -> str:
    """The text of ``<name>.sql`` in ``package``."""
    return (resources.files(package) / f"{name}.sql").read_text(encoding="utf-8")

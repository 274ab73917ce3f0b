"""Plain SQL statements of what several jobs compute, for cross-checking.

Each ``<job>.sql`` file states one job's result in standard SQL over the raw
tables (registered as views named aluno, escola, turma, frequencia and
avaliacao), written independently of the DataFrame plan.  The test suite runs
them in DuckDB and compares results; they are never used to compute anything.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()

"""The reports and batch jobs, each a function of input DataFrames.

Some jobs have a reference query in SQL beside their code (``<job>.sql``),
written against the landed tables by name. It states the job's result
independently of the Spark plan and is used by the tests. Parameters appear
as ``:as_of`` (epoch seconds), ``:day0`` (UTC date of ``as_of``) and
``:day1`` (the day before).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str, as_of: int | None = None) -> str:
    """Text of the reference query ``<name>.sql`` with parameters filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    if as_of is not None:
        from skytrack.functions.dates import as_of_days

        day0, day1 = as_of_days(as_of, 2)
        text = text.replace(":as_of", str(int(as_of))).replace(":day0", day0).replace(":day1", day1)
    return text


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

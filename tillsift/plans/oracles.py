"""DuckDB SQL stating what each query returns, collected from the job modules."""

from __future__ import annotations


def all_sql() -> dict[str, str]:
    from tillsift.plans import cleaning, raw_jobs, report_jobs

    out: dict[str, str] = {}
    for mod in (raw_jobs, cleaning, report_jobs,):
        out.update(getattr(mod, "SQL", {}))
    return out

"""Render reports as text for a terminal, an alert or a pull request. Rows are consumed one at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

from pyspark.sql import Row

_MARKUP_CHARS = "|\\`*[]@<>&"
_DIFF_TITLES = {
    "rows": "Size",
    "distribution": "Values of {}",
    "blanks": "Blank cells",
    "total": "Totals",
}


def format_verdict(subject: str, verdict: Row) -> str:
    """Format a ``run_gate`` verdict as a one-line alert message."""
    if verdict.passed:
        return f"passed: {subject}, {verdict.total_rows} rows"
    failing_checks = verdict.failing_checks.replace(",", ", ")
    return f"BLOCKED: {subject}, {verdict.total_rows} rows, {verdict.violations} violations of {failing_checks}"


def format_checks(verdict: Row) -> Iterator[str]:
    """Yield one line per check in a verdict, including checks that passed."""
    for check in verdict.checks:
        yield f"{'fail' if check.failed else 'pass'}{check.failed:>14,}  {check.check_name} ({check.column_name})"


def review_line(check: Row) -> str:
    """Format one ``compare_gates`` check with its baseline and current failure counts."""
    counts = f"{check.baseline_failed:,} -> {check.current_failed:,} ({check.delta:+,})"
    return f"{'fail' if check.blocks_merge else 'pass'}  {check.check_name}: {counts}"


def format_diff_markdown(report: Iterable[Row]) -> Iterator[str]:
    """Yield a ``diff_report`` as Markdown lines, with one table per section and per distribution."""
    for title, section_rows in groupby(
        report, lambda row: _DIFF_TITLES[row.section].format(row.column_name)
    ):
        yield from [
            f"### {title}",
            "",
            "| | baseline | current | change | |",
            "|:--|--:|--:|--:|:--|",
        ]
        for row in section_rows:
            label = (
                row.value
                if row.section == "distribution"
                else row.column_name or "rows"
            )
            fmt = ",.2f" if row.section == "total" else ",.0f"
            metrics = f"{row.baseline_figure:{fmt}} | {row.current_figure:{fmt}} | {row.delta:+{fmt}}"
            yield f"| {_escape_cell(label)} | {metrics} | {row.flag or ''} |"
        yield ""


def _escape_cell(text: str) -> str:
    """Escape feed text so it cannot break the Markdown table or inject markup."""
    escaped = (
        f"&#{ord(char)};" if char in _MARKUP_CHARS or not char.isprintable() else char
        for char in text
    )
    return "".join(escaped) or "*blank*"

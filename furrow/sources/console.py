"""Helpers for printing tables to the console."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

PREVIEW_ROWS = 20


def preview(title: str, df: DataFrame) -> None:
    """Print the first rows of ``df`` without truncating values."""
    print(f"{title}:")
    df.show(PREVIEW_ROWS, truncate=False)


def print_table(
    title: str, columns: Sequence[str], rows: Iterable[Sequence[str]]
) -> None:
    """Print already collected rows in the same format as ``preview``."""
    lines = [columns, *rows]
    widths = [max(map(len, cells)) for cells in zip(*lines)]
    border = "+" + "+".join("-" * width for width in widths) + "+"
    header, *body = (
        "|" + "|".join(map(str.ljust, line, widths)) + "|" for line in lines
    )
    print(f"{title}:", border, header, border, *body, border, "", sep="\n")

"""Column mapping: select, rename and cast in one projection."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEP = re.compile(r"([^.\[\]]+)|\[(\d+)\]")


def apply_mapping(df: DataFrame, mappings: list[tuple[str, str, str, str]],
                  case_sensitive: bool = False) -> DataFrame:
    """Keep only the mapped columns, each as ``(source, source_type, target, target_type)``.

    Source names are matched without regard to case unless ``case_sensitive``;
    unmapped columns are dropped.
    """
    by_name = {(c if case_sensitive else c.lower()): c for c in df.columns}
    columns = []
    for source, _source_type, target, target_type in mappings:
        key = source if case_sensitive else source.lower()
        if key not in by_name:
            raise ValueError(f"column {source!r} is not in {df.columns}")
        columns.append(F.col(by_name[key]).cast(target_type).alias(target))
    return df.select(*columns)


def path_column(path: str) -> Column:
    """A column for a nested path such as ``info.actors[0]`` or ``info.rating``.

    Missing fields and indexes past the end of a list give NULL instead of failing.
    """
    steps = [(m.group(1), m.group(2)) for m in _STEP.finditer(path)]
    if not steps or steps[0][0] is None:
        raise ValueError(f"bad path {path!r}")
    column = F.col(steps[0][0])
    for name, index in steps[1:]:
        column = F.get(column, int(index)) if index is not None else column.getField(name)
    return column


def project_paths(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Select nested paths under new names: ``{"first_actor": "info.actors[0]"}``."""
    return df.select(*[path_column(path).alias(name) for name, path in paths.items()])


def open_path_column(item: str, path: str, data_type: str) -> Column:
    """The value at ``path`` of a variant column, whose items need no declared shape.

    NULL where the path is missing, where a step meets a value of another kind, and where the value
    doesn't fit ``data_type``."""
    steps = [f"[{m.group(2)}]" if m.group(2) else f"['{m.group(1)}']" for m in _STEP.finditer(path)]
    if not steps:
        raise ValueError(f"bad path {path!r}")
    return F.try_variant_get(F.col(item), "$" + "".join(steps), data_type)


def project_open_paths(df: DataFrame, item: str, paths: dict[str, tuple[str, str]]) -> DataFrame:
    """Replace the variant column ``item`` by typed paths: ``{"first_actor": ("info.actors[0]", "string")}``."""
    return df.select(*[open_path_column(item, path, kind).alias(name) for name, (path, kind) in paths.items()],
                     *[F.col(c) for c in df.columns if c != item])

"""Decision trees fitted by Spark ML as plain column expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class Split:
    """Goes to ``low`` if the feature is at most the threshold, else to ``high``."""
    feature: int
    threshold: float
    low: Split | float
    high: Split | float


def read_tree(description: str) -> Split | float:
    """The tree that a Spark ML tree model's ``toDebugString`` describes; a leaf is its prediction."""
    lines = iter([line.strip() for line in description.splitlines() if re.match(r"\s+(If|Else|Predict)", line)])

    def node() -> Split | float:
        line = next(lines)
        if line.startswith("Predict"):
            return float(line.split(":")[1])
        feature, threshold = _SPLIT.match(line).groups()
        low = node()
        next(lines)  # the Else line repeats the split
        return Split(int(feature), float(threshold), low, node())

    return node()


def leaf_paths(tree: Split | float, path: tuple = ()) -> Iterator[tuple[tuple[int, str, float], ...]]:
    """The conditions ``(feature, "<=" or ">", threshold)`` that lead to each leaf."""
    if isinstance(tree, Split):
        yield from leaf_paths(tree.low, (*path, (tree.feature, "<=", tree.threshold)))
        yield from leaf_paths(tree.high, (*path, (tree.feature, ">", tree.threshold)))
    elif path:
        yield path


def tree_value(tree: Split | float, features: Sequence[Column] | Column) -> Column:
    """The tree's prediction from feature columns, or from an array column."""
    if not isinstance(tree, Split):
        return F.lit(tree)
    return F.when(features[tree.feature] <= tree.threshold, tree_value(tree.low, features)).otherwise(
        tree_value(tree.high, features))

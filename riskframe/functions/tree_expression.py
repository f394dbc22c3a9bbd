"""Decision trees as a built-in expression, for models that are small enough to compile."""

from collections.abc import Sequence
from math import isfinite

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, expr, lit

# Beyond these sizes, planning and compiling the expression costs more than it saves.
MAX_NODES = 5_000
MAX_TREES = 200
MAX_DEPTH = 30


def fits_expression_limits(trees: Sequence[dict]) -> bool:
    return (
        len(trees) <= MAX_TREES
        and sum(len(tree["value"]) for tree in trees) <= MAX_NODES
        and all(tree["depth"] <= MAX_DEPTH for tree in trees)
    )


def sum_leaf_values(trees: Sequence[dict], inputs: Sequence[str]) -> Column:
    """The sum of the leaves that a row reaches, given a double column per feature. Null goes right."""

    def reached(tree: dict, node: int) -> str:
        if tree["left"][node] == node:
            return _double_literal(tree["value"][node])
        test = f"{inputs[tree['feature'][node]]} <= {_double_literal(tree['threshold'][node])}"
        return f"IF({test}, {reached(tree, tree['left'][node])}, {reached(tree, tree['right'][node])})"

    # A lambda keeps the projection out of whole-stage code generation, which would put all trees into
    # one method that is too long for the JVM to compile. On its own it is split into short methods.
    zero = aggregate(array(*inputs[:1]), lit(0.0), lambda total, _: total)
    return zero + expr(" + ".join(reached(tree, 0) for tree in trees))


def _double_literal(number: float) -> str:
    return f"{float(number)!r}D" if isfinite(number) else f"DOUBLE('{number}')"

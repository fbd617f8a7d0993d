"""Helpers for building multiple column expressions at once."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, transform


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]


def format_each(template: str, names: Iterable[object]) -> list[str]:
    """Format the SQL ``template`` once per name, substituting the name for ``{0}``."""
    return [template.format(name) for name in names]


def explode_structs(structs: Iterable[str]) -> Column:
    """Explode SQL structs into one row each. Any aggregates in them are computed in one pass."""
    return expr(f"inline(array({', '.join(structs)}))")


def unpivot_columns(label_col: str, names: Iterable[str], **fields: str) -> Column:
    """Unpivot to one row per name, with the name in ``label_col`` and a column per field template.

    Unlike ``DataFrame.unpivot``, this preserves partitioning, so a subsequent group by symbol
    does not need a second shuffle.
    """
    columns = [
        f"'{{0}}' AS {label_col}",
        *(f"{template} AS {name}" for name, template in fields.items()),
    ]
    return explode_structs(format_each(f"struct({', '.join(columns)})", names))


def matching_labels(conditions: Mapping[str, str]) -> Column:
    """Return an array of the labels whose SQL condition is true, in the given order."""
    labels = (
        f"CASE WHEN {condition} THEN '{label}' END"
        for label, condition in conditions.items()
    )
    return expr(f"array_compact(array({', '.join(labels)}))")


def first_matching_label(conditions: Mapping[str, str]) -> Column:
    """Return the first label whose SQL condition is true, or null if none matches."""
    branches = (
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return expr(f"CASE {' '.join(branches)} END")


def any_of(conditions: Iterable[str]) -> str:
    """Build a SQL predicate that is true if any condition is, and false (never null) otherwise."""
    return (
        f"coalesce({' OR '.join(f'({condition})' for condition in conditions)}, false)"
    )


def count_sorted(values: str, comparison: str, at_most: int) -> Column:
    """Count leading elements of an ascending array that satisfy ``comparison``, e.g. ``<= date``.

    Uses binary search over up to ``at_most`` elements. Returns 0 for a null array.
    """
    strides = ", ".join(
        str(2**power) for power in reversed(range(at_most.bit_length()))
    )
    step_expr = (
        f"if(get({values}, found + stride - 1) {comparison}, found + stride, found)"
    )
    search_expr = f"aggregate(array({strides}), 0, (found, stride) -> {step_expr})"
    return expr(f"if({values} IS NULL, 0, {search_expr})")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row despite optimiser rewrites."""
    return transform(array(value), func)[0]

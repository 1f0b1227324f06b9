"""Column expressions shared by the text operators. All of them run in the JVM."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    floor,
    get,
    isnull,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_identity() -> Column:
    """Return a row key combining ``doc_id`` and a hash of the text. It sorts by id, nulls last."""
    content_hash = xxhash64("text").alias("content")
    return struct(isnull("doc_id").alias("no_id"), "doc_id", content_hash)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, since Spark doesn't reuse subexpressions in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Return the value of the first case whose condition is true, or ``default`` if none is."""
    expr = F
    for condition, value in cases:
        expr = expr.when(condition, value)
    return expr.otherwise(default)


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty array. Doubling the stride keeps long arrays cheap."""

    def add_stride(sums: Column, power: Column) -> Column:
        stride = F.pow(lit(2), power).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return aggregate(sequence(lit(0), floor(log2(size(numbers)))), numbers, add_stride)


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return each leftmost non-overlapping ``match`` with its ``end`` offset in code points."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        matches_with_offsets = zip_with(
            matches,
            prefix_sums(offset_deltas),
            lambda match, end: struct(match.alias("match"), end.alias("end")),
        )
        return when(size(matches) > 0, matches_with_offsets).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)

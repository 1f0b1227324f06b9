"""Parse, permute and format numeric dates using only Spark SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array_join,
    array_position,
    concat_ws,
    date_sub,
    get,
    lit,
    lpad,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trunc,
    when,
    xxhash64,
)

from nightmart.llm.expressions import case_when, let

_YEAR = r"(?:19|20)\d\d"
DATE_PATTERN = rf"(?:{_YEAR}[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-]{_YEAR})(?!\d)"


def to_iso_date(date_str: Column) -> Column:
    """Convert a date string to ``yyyy-MM-dd`` without checking that it is a valid date."""
    fields = map_from_arrays(_infer_field_order(date_str), split(date_str, r"\D"))
    return concat_ws("-", fields["y"], *(lpad(fields[name], 2, "0") for name in "md"))


def format_date_like(template: Column, iso_date: Column) -> Column:
    """Format an ISO date with the field order, separator and padding of the ``template`` date."""
    fields = map_from_arrays(lit(list("ymd")), split(iso_date, "-"))
    ordered = array_join(
        transform(_infer_field_order(template), lambda name: fields[name]), "-"
    )
    unpadded = when(template.rlike(r"\b\d\b"), regexp_replace(ordered, r"\b0", ""))
    return replace(
        unpadded.otherwise(ordered), lit("-"), regexp_extract(template, r"\D", 0)
    )


def permute_date_within_year(date: Column, seed: Column) -> Column:
    """Map a date to its successor in a seeded cyclic permutation of its year. Nulls stay null.

    For a given seed there are no fixed points or collisions, even if every day of the year is used.
    """
    year_start = trunc(date, "year")
    year_dates = sequence(year_start, date_sub(add_months(year_start, 12), 1))

    def shuffle_dates(bound_seed: Column) -> Column:
        hashed_dates = transform(
            year_dates, lambda d: struct(xxhash64(bound_seed, d), d.alias("day"))
        )
        return sort_array(hashed_dates)["day"]

    def get_next_date(cycle: Column) -> Column:
        return get(cycle, (array_position(cycle, date) % size(cycle)).cast("int"))

    return let(let(seed, shuffle_dates), get_next_date)


def _infer_field_order(date_str: Column) -> Column:
    """Infer the field order. Year-last dates are day-first unless the middle field exceeds 12."""
    cases = [
        (date_str.rlike(r"^\d{4}"), "ymd"),
        (date_str.rlike(r"\D(?:1[3-9]|[23]\d)\D"), "mdy"),
    ]
    return split(case_when(cases, "dmy"), "")

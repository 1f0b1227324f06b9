"""Statistical tests for whether a token was drawn at random from an encoding's alphabet.

Implemented entirely as Spark expressions, with running time linear in the token length.
"""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    exp,
    floor,
    greatest,
    instr,
    least,
    lit,
    log,
    replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from nightmart.llm.expressions import case_when, let, total

_BASE62_ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Encoding name -> (detection pattern, alphabet), narrowest first. Single-case letters imply an
# encoding only when combined with a digit; otherwise every word would match.
_ENCODINGS = {
    "decimal": ("[0-9]+", string.digits),
    "hex": ("[0-9a-f]+", string.digits + "abcdef"),
    "upper_hex": ("[0-9A-F]+", string.digits + "ABCDEF"),
    "base32": ("[A-Z]*+[A-Z2-7]+", string.ascii_uppercase + "234567"),
    "base36": ("[a-z]*+[a-z0-9]+", string.digits + string.ascii_lowercase),
    "upper_base36": ("[A-Z]*+[A-Z0-9]+", string.digits + string.ascii_uppercase),
    "base62": ("[A-Za-z0-9]+", _BASE62_ALPHABET),
    "base64": (".*", _BASE62_ALPHABET + "+/"),
}
_QUARTERS = 4


def score_randomness(token: Column) -> Column:
    """Return a struct of the inferred ``encoding``, per-test p-values and combined ``p_value``.

    The token must have at least two characters, all from a base64 alphabet. Two chi-squared tests
    check uniformity: ``quarters`` across the four quarters of the alphabet, which even a short
    token populates, and ``symbols`` within them. ``runs`` tests transitions between the alphabet's
    lower and upper halves, and ``serial`` tests the residual correlation of adjacent characters.
    For random tokens the tests are independent, so Fisher's method yields a uniform ``p_value``.
    Words, identifiers, paths and sequential patterns score near zero.
    """

    def score_with_encoding(encoding: Column) -> Column:
        alphabet = case_when(
            (encoding == name, chars) for name, (_, chars) in _ENCODINGS.items()
        )
        normalized = translate(token, "-_", "+/")
        p_values = let(
            alphabet,
            lambda symbols: let(
                normalized, lambda text: _compute_p_values(text, symbols)
            ),
        )
        return let(
            p_values,
            lambda p: p.withField("encoding", encoding).withField(
                "p_value", _fisher_combined_p_value(p)
            ),
        )

    encoding_cases = (
        (token.rlike(f"^{pattern}$"), name) for name, (pattern, _) in _ENCODINGS.items()
    )
    return let(case_when(encoding_cases), score_with_encoding)


def _compute_p_values(token: Column, alphabet: Column) -> Column:
    alphabet_size = F.length(alphabet)
    length = F.length(token)

    def count_symbol(symbol: Column) -> Column:
        return length - F.length(replace(token, symbol))

    def compute_statistics(ranks: Column) -> Column:
        sum_squares = total(
            transform(split(alphabet, ""), lambda symbol: count_symbol(symbol) ** 2)
        )
        products = _adjacent_products(
            transform(ranks, lambda rank: rank - (alphabet_size - 1) / 2)
        )
        scale = sqrt(length - 1)
        return struct(
            (sum_squares * alphabet_size / length - length).alias("symbols"),
            _quarters_chi_squared(ranks, alphabet_size).alias("quarters"),
            (total(transform(products, lambda x: signum(x))) / scale).alias("runs"),
            (total(products) * 12 / (alphabet_size**2 - 1) / scale).alias("serial"),
        )

    def to_p_values(stats: Column) -> Column:
        # Correlation between the runs and serial statistics for random tokens.
        correlation = 0.75 * alphabet_size**2 / (alphabet_size**2 - 1)
        serial_residual = (stats["serial"] - correlation * stats["runs"]) / sqrt(
            1 - correlation**2
        )
        within_quarters = F.abs(stats["symbols"] - stats["quarters"])
        return struct(
            _chi_squared_tail(stats["quarters"], lit(_QUARTERS - 1)).alias("quarters"),
            _chi_squared_tail(within_quarters, alphabet_size - _QUARTERS).alias(
                "symbols"
            ),
            (2 * _normal_tail(F.abs(stats["runs"]))).alias("runs"),
            (2 * _normal_tail(F.abs(serial_residual))).alias("serial"),
        )

    ranks = transform(split(token, ""), lambda symbol: instr(alphabet, symbol) - 1)
    return let(let(ranks, compute_statistics), to_p_values)


def _adjacent_products(values: Column) -> Column:
    def multiply_adjacent(array: Column) -> Column:
        n_pairs = size(array) - 1
        return zip_with(
            F.slice(array, 1, n_pairs), F.slice(array, 2, n_pairs), lambda a, b: a * b
        )

    return let(values, multiply_adjacent)


def _quarters_chi_squared(ranks: Column, alphabet_size: Column) -> Column:
    def compute_term(quarter: int) -> Column:
        low, high = (
            floor(alphabet_size * edge / _QUARTERS) for edge in (quarter, quarter + 1)
        )
        observed = size(F.filter(ranks, lambda rank: (rank >= low) & (rank < high)))
        expected = size(ranks) / alphabet_size * (high - low)
        return (observed - expected) ** 2 / expected

    return sum(map(compute_term, range(_QUARTERS)))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper tail to within 0.3% (Börjesson and Sundberg, 1979)."""

    def approximate_tail(z: Column) -> Column:
        density = exp(-(z**2) / 2) / math.sqrt(2 * math.pi)
        tail_probability = density / (0.661 * F.abs(z) + 0.339 * sqrt(z**2 + 5.51))
        return when(z > 0, least(tail_probability, lit(0.5))).otherwise(
            1 - tail_probability
        )

    return let(z_score, approximate_tail)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail by the Wilson-Hilferty (1931) cube-root transform."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _fisher_combined_p_value(p_values: Column) -> Column:
    """Combine the four independent p-values using Fisher's method."""
    product = math.prod(
        p_values[name] for name in ("quarters", "symbols", "runs", "serial")
    )
    neg_log_product = -log(greatest(product, lit(1e-300)))
    return let(neg_log_product, lambda x: exp(-x) * (1 + x + x**2 / 2 + x**3 / 6))

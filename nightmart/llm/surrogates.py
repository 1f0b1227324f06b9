"""Pseudonymize personal data with realistic surrogates, consistently across a corpus.

Each entity maps to one surrogate regardless of location or formatting, which preserves referential
integrity. Different entities get different surrogates, and none collides with a real value in the
corpus. Only known given names and dates of birth are reused: names are permuted within their gender
and script, and dates within their year.

Texts without a mention are neither shuffled nor changed, and no Python runs on the executors.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    every,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from nightmart.llm.expressions import prefix_sums
from nightmart.llm.personal_data import (
    GIVEN_NAMES,
    Gazetteer,
    parse_mention,
    has_mentions,
    split_at_mentions,
)
from nightmart.llm.surrogate_values import (
    permute_entity,
    build_given_name_swaps,
    format_surrogate,
    propose_surrogate,
)
from nightmart.operators.joins import lookup_join
from nightmart.operators.rows import stack
from nightmart.workspace import materialize

_MAX_ATTEMPTS = 40


def replace_personal_data(
    documents: DataFrame,
    key: bytes | None = None,
    given_names: Gazetteer = GIVEN_NAMES,
    output: str = "surrogates",
) -> DataFrame:
    """Replace personal data in ``text`` and list each surrogate's kind, start and end in ``output``.

    Names, dates of birth, street, e-mail, IP and MAC addresses, credentials, and phone, card, bank
    and social security numbers are replaced. Offsets are in code points of the new text.

    Pass the same secret ``key`` for consistent surrogates across runs. It is exposed in Spark query
    plans, so keep event logs private. By default, the key is a digest of the affected texts and
    cannot be derived without access to them.

    Null and empty texts are unchanged, and long texts are scanned in full. Duplicate rows are kept
    and rewritten identically. Other columns pass through, but an existing ``output`` column is
    replaced. Empty input gives an empty result.
    """
    documents = documents.drop(output)
    is_affected = has_mentions(col("text"), given_names)
    affected_docs = materialize(
        documents.filter(is_affected).select(
            monotonically_increasing_id().alias("number"),
            struct("*").withField("text", lit("")).alias("row"),
            split_at_mentions(col("text"), given_names).alias("parts"),
        )
    )
    mentions = materialize(
        affected_docs.select(
            "number", posexplode("parts.mentions").alias("place", "mention")
        ).select("number", "place", inline(array(parse_mention(col("mention")))))
    )
    surrogates = assign_surrogates(
        mentions, key or _derive_key(affected_docs), given_names
    )
    replacement = concat(
        "label", format_surrogate(col("kind"), col("value"), col("surrogate"))
    )
    edits = (
        lookup_join(mentions, surrogates, ["entity", "kind"], "inner")
        .groupBy("number")
        .agg(
            collect_list(struct("place", "kind", replacement.alias("written"))).alias(
                "edits"
            )
        )
    )
    rewritten_docs = _apply_edits(affected_docs.join(edits, "number", "left"), output)
    return rewritten_docs.union(
        documents.filter(~is_affected).withColumn(output, array())
    )


def assign_surrogates(
    mentions: DataFrame, key: bytes, given_names: Gazetteer
) -> DataFrame:
    """Return one row per ``kind`` and ``entity``, with a unique ``surrogate``.

    A candidate is rejected if it is a real entity or is already assigned. When candidates collide,
    the entity that sorts first gets the value. The rest retry, which usually takes at most one more
    attempt.
    """
    name_swaps = build_given_name_swaps(key, given_names)
    kind, entity = col("kind"), col("entity")

    def is_given_name(value: Column) -> Column:
        return (kind == "name") & value.isin(*name_swaps)

    distinct_entities = mentions.select("entity", "kind").distinct()
    permuted = materialize(
        distinct_entities.withColumn(
            "surrogate", permute_entity(key, kind, entity, name_swaps)
        )
    )
    entities = permuted.drop("surrogate")
    assigned = [permuted.filter(isnotnull("surrogate"))]
    unassigned = permuted.filter(isnull("surrogate")).drop("surrogate")
    for attempt in range(_MAX_ATTEMPTS):
        if unassigned.isEmpty():
            return stack(assigned)
        candidates = unassigned.withColumn(
            "surrogate", propose_surrogate(key, kind, entity, attempt)
        )
        reserved_values = [
            entities.toDF("surrogate", "kind"),
            stack(assigned).drop("entity"),
        ]
        available_candidates = materialize(
            stack([candidates, *reserved_values])
            .groupBy("surrogate", "kind")
            .agg(
                F.min(entity).alias("entity"),
                every(entity.isNotNull()).alias("is_free"),
            )
            .filter("is_free")
        )
        assigned.append(
            available_candidates.filter(~is_given_name(col("surrogate"))).drop(
                "is_free"
            )
        )
        unassigned = materialize(
            unassigned.join(assigned[-1], ["entity", "kind"], "anti")
        )
    raise RuntimeError("A kind of entity is too dense to give each its own surrogate")


def _derive_key(affected_docs: DataFrame) -> bytes:
    hash_sums = (
        F.sum(xxhash64(lit(salt), "parts").cast("decimal(28, 0)")) for salt in range(4)
    )
    return hashlib.sha256(
        repr(tuple(affected_docs.agg(*hash_sums).first())).encode()
    ).digest()


def _apply_edits(df: DataFrame, output: str) -> DataFrame:
    """Rebuild each row's text by interleaving the unchanged gaps with the replacements."""
    edits, gaps = col("edits"), col("parts.gaps")
    segments = zip_with(gaps, edits, lambda gap, edit: concat_ws("", gap, edit.written))
    end_offsets = prefix_sums(transform("pieces", lambda segment: length(segment)))

    def build_span(edit: Column, end: Column) -> Column:
        start = end - length(edit.written)
        return struct(edit.kind.alias("kind"), start.alias("start"), end.alias("end"))

    return (
        df.withColumn("edits", sort_array(coalesce(edits, array())))
        .withColumn("pieces", segments)
        .select(
            col("row").withField("text", array_join("pieces", "")).alias("row"),
            zip_with(edits, F.slice(end_offsets, 1, size(edits)), build_span).alias(
                "surrogates"
            ),
        )
        .select("row.*", col("surrogates").alias(output))
    )

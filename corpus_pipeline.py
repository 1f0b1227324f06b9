"""From raw documents to packed training sequences.

Each stage consumes the output of the previous stage. All but the last preserve the input columns,
including extra columns of any name, and update ``n_chars`` when the text changes. Every stage
processes texts of any length without truncation, accepts nulls in any column, and returns an empty
DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size, when

from nightmart.llm.jaccard_join import drop_near_duplicates
from nightmart.llm.packing import pack_documents
from nightmart.llm.quality import filter_quality_outliers
from nightmart.llm.queries import END_OF_DOCUMENT, read_table
from nightmart.llm.repeats import remove_repeats
from nightmart.llm.surrogates import replace_personal_data
from nightmart.llm.vocabulary import Vocabulary
from nightmart.operators.rows import make_unique_column_name
from nightmart.session import build_session
from nightmart.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outliers in their language and source.

    A null language or source forms its own group. Duplicate rows are kept or dropped together, and
    a text exactly at a threshold is kept.
    """
    return filter_quality_outliers(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word shingles.

    The threshold is inclusive. One copy of each duplicate row is kept, and null ids sort last. Null
    and empty texts are never treated as duplicates, so all of them are kept.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that appear in an earlier document.

    Documents left blank by the removal are dropped. Null texts, empty texts and rows with a null id
    are unchanged. Rows with the same id are not deduplicated against each other.
    """
    edits_col = make_unique_column_name("edits", docs)
    is_blank_after_edits = (size(edits_col) > 0) & ~col("text").rlike(r"\S")
    return _drop_edits_column(
        remove_repeats(docs, min_bytes=50, output=edits_col).filter(
            ~is_blank_after_edits
        ),
        edits_col,
    )


def protect_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace names, addresses, numbers and credentials with surrogate values.

    No rows are dropped. Null and empty texts are unchanged, and duplicate rows get identical
    replacements.
    """
    edits_col = make_unique_column_name("edits", docs)
    return _drop_edits_column(replace_personal_data(docs, output=edits_col), edits_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack the chunks into sequences of at most 4,096 tokens.

    A null or empty text yields only the end-of-document token. Every row is packed, including
    duplicates and rows with a null id. Extra columns are dropped.
    """
    packed_df = pack_documents(docs, Vocabulary(), END_OF_DOCUMENT)
    return packed_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", protect_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a folder's ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--source", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--target", required=True, help="new folder for the packed pieces"
    )
    options = parser.parse_args(argv)
    run(build_session(), options.source).write.parquet(options.target)


def _drop_edits_column(df: DataFrame, edits_col: str) -> DataFrame:
    if "n_chars" in df.columns:
        length = when(size(edits_col) > 0, F.length("text")).otherwise(col("n_chars"))
        df = df.withColumn("n_chars", length)
    return df.drop(edits_col)


if __name__ == "__main__":
    main()

"""Read the app's operational layout, which has separate tables per content kind and activity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from nightmart.operators.rows import stack
from nightmart.sources.schemas import SCHEMAS, SchemaError

# Maps each operational publication table to its content kind and kind-specific columns.
PUBLICATION_TABLES = {
    "articles": ("article", ("content", "date")),
    "stories": ("story", ("content", "date")),
    "musics": ("music", ("singer",)),
}

# Maps each operational like or view table to its content kind and activity.
ENGAGEMENT_TABLES = {
    "article_likes": ("article", "like"),
    "article_views": ("article", "view"),
    "music_likes": ("music", "like"),
    "music_views": ("music", "view"),
    "story_likes": ("story", "like"),
    "story_views": ("story", "view"),
    "post_likes": ("post", "like"),
}

PAYMENT_TABLE = "transactions"

OPERATIONAL_TABLES = (*PUBLICATION_TABLES, *ENGAGEMENT_TABLES, PAYMENT_TABLE)


def to_stacked_layout(tables: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """Convert the twenty operational tables into the twelve that the jobs read.

    An already stacked source is returned unchanged. A staged ``engagements`` table takes
    precedence over the seven operational engagement tables. Kind and activity are literals in each
    union branch, so a job that filters on them scans only the tables it needs.
    """
    if "publications" in tables or not any(
        name in tables for name in ENGAGEMENT_TABLES
    ):
        return tables
    _validate_operational_tables(tables)
    publications = stack(
        tables[name].withColumn("kind", lit(kind))
        for name, (kind, _) in PUBLICATION_TABLES.items()
    )
    engagements = stack(
        tables[name]
        .withColumnRenamed(f"{kind}_id", "content_id")
        .withColumns({"kind": lit(kind), "activity": lit(activity)})
        for name, (kind, activity) in ENGAGEMENT_TABLES.items()
    )
    return {
        "publications": publications,
        "engagements": engagements,
        "payments": tables[PAYMENT_TABLE],
        **{name: tables[name] for name in SCHEMAS if name in tables},
    }


def _validate_operational_tables(tables: Mapping[str, DataFrame]) -> None:
    """Check that required tables and columns exist, as a union would null-fill missing columns."""
    required_columns = {
        **{
            n: ("id", "doctor_id", "title", *extra_columns)
            for n, (_, extra_columns) in PUBLICATION_TABLES.items()
        },
        **{
            n: (f"{kind}_id", "updated_at")
            for n, (kind, _) in ENGAGEMENT_TABLES.items()
        },
    }
    errors = [
        f"table {name} is missing" for name in OPERATIONAL_TABLES if name not in tables
    ]
    errors += [
        f"column {name}.{column} is missing"
        for name, columns in required_columns.items()
        for column in columns
        if name in tables and column not in tables[name].columns
    ]
    if errors:
        raise SchemaError(errors)

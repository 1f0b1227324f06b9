"""Registry of the twenty star schema tables and their source requirements."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StringType, StructType

from nightmart.model.dimensions import DIMENSIONS
from nightmart.model.facts import FACTS
from nightmart.sources import Tables
from nightmart.sources.schemas import CONVERTED_COLUMNS, SCHEMAS, validate_schemas

TABLE_NAMES = (*DIMENSIONS, *FACTS)

# The source tables from which each dimension and fact is built.
INPUT_TABLES = {
    "dim_users": ["users"],
    "dim_doctors": ["doctors"],
    "dim_articles": ["publications"],
    "dim_inspirational_stories": ["publications"],
    "dim_music": ["publications"],
    "dim_forum": ["forums"],
    "dim_post": ["posts"],
    "dim_user_moods": ["moods", "mood_types"],
    "dim_complaints": ["complaints"],
    "dim_consultations": ["consultations"],
    "dim_transactions": ["payments"],
    "dim_ratings": ["ratings"],
    "fact_article_fix": ["publications", "engagements"],
    "fact_music_fix": ["publications", "engagements"],
    "fact_story_fix": ["publications", "engagements"],
    "fact_post_fix": ["posts", "engagements"],
    "fact_consultation_doctor_fix": ["consultations"],
    "fact_consultation_user_fix": ["consultations"],
    "fact_transaction_fix": ["payments", "consultations"],
    "fact_rating_fix": ["ratings"],
}

_AUDIT_COLUMNS = {"created_at", "updated_at", "deleted_at"}

# Declared source columns that are optional because no dimension or fact reads them.
_UNUSED_COLUMNS = {
    "users": _AUDIT_COLUMNS,
    "doctors": _AUDIT_COLUMNS | {"practice_province"},
    "publications": _AUDIT_COLUMNS,
    "forums": {"deleted_at"},
    "posts": {"deleted_at"},
    "mood_types": _AUDIT_COLUMNS,
    "moods": _AUDIT_COLUMNS,
    "complaints": _AUDIT_COLUMNS,
    "consultations": {"deleted_at"},
    "payments": {"created_at", "deleted_at"},
    "ratings": {"created_at", "deleted_at"},
    "engagements": {"user_id", "created_at", "deleted_at"},
}

# The facts parse these timestamps, and the dimensions pass the publication date through unchanged.
_ACCEPTED_TYPES = {
    **CONVERTED_COLUMNS,
    "consultations.updated_at": (StringType, DateType),
    "ratings.updated_at": (StringType, DateType),
    "publications.date": (StringType, DateType),
}


def get_required_schemas(
    table_names: Collection[str] = TABLE_NAMES,
) -> dict[str, StructType]:
    """Return the source schemas required to build the given dimension and fact tables."""
    unknown_tables = sorted(set(table_names) - set(TABLE_NAMES))
    if unknown_tables:
        raise ValueError(
            f"The star schema has no table named {', '.join(unknown_tables)}"
        )
    required_tables = {table for name in table_names for table in INPUT_TABLES[name]}
    return {
        table: StructType(
            [field for field in schema if field.name not in _UNUSED_COLUMNS[table]]
        )
        for table, schema in SCHEMAS.items()
        if table in required_tables
    }


def validate_inputs(tables: Tables, table_names: Collection[str] = TABLE_NAMES) -> None:
    """Validate required tables and columns, reporting all missing or invalid ones in one error."""
    validate_schemas(tables, get_required_schemas(table_names), _ACCEPTED_TYPES)


def build_table(name: str, tables: Tables, run_time: datetime) -> DataFrame:
    """Build the named dimension or fact table for a single run."""
    return (
        DIMENSIONS[name](tables)
        if name in DIMENSIONS
        else FACTS[name](tables, run_time)
    )

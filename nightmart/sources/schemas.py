"""Schema definitions for the app's tables, and validation of sources against them."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_BIGINT = LongType()
_TEXT = StringType()
_FLAG = BooleanType()
_MONEY = DecimalType(18, 2)
_TIME = TimestampNTZType()


def _build_table_schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, followed by the three standard audit timestamps."""
    columns.update(created_at=_TIME, updated_at=_TIME, deleted_at=_TIME)
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ACCOUNT_FIELDS = dict(
    id=_BIGINT,
    username=_TEXT,
    email=_TEXT,
    name=_TEXT,
    address=_TEXT,
    phone_number=_TEXT,
    gender=_TEXT,
)

SCHEMAS: dict[str, StructType] = {
    "users": _build_table_schema(**_ACCOUNT_FIELDS, age=_BIGINT, points=_BIGINT),
    "doctors": _build_table_schema(
        **_ACCOUNT_FIELDS,
        is_available=_FLAG,
        balance=_MONEY,
        experience=_BIGINT,
        practice_location=_TEXT,
        practice_city=_TEXT,
        practice_province=_TEXT,
        fee=_MONEY,
        specialist=_TEXT,
    ),
    "publications": _build_table_schema(
        id=_BIGINT,
        kind=_TEXT,
        doctor_id=_BIGINT,
        title=_TEXT,
        content=_TEXT,
        singer=_TEXT,
        date=_TIME,
    ),
    "forums": _build_table_schema(
        id=_BIGINT, doctor_id=_BIGINT, name=_TEXT, description=_TEXT
    ),
    "posts": _build_table_schema(
        id=_BIGINT, user_id=_BIGINT, forum_id=_BIGINT, content=_TEXT
    ),
    "mood_types": _build_table_schema(id=_BIGINT, name=_TEXT),
    "moods": _build_table_schema(
        id=_BIGINT, user_id=_BIGINT, mood_type_id=_BIGINT, date=_TEXT
    ),
    "complaints": _build_table_schema(
        id=_BIGINT,
        name=_TEXT,
        age=_BIGINT,
        gender=_TEXT,
        message=_TEXT,
        medical_history=_TEXT,
    ),
    "consultations": _build_table_schema(
        id=_BIGINT,
        user_id=_BIGINT,
        doctor_id=_BIGINT,
        complaint_id=_BIGINT,
        payment_status=_TEXT,
        is_accepted=_FLAG,
        is_active=_FLAG,
        status=_TEXT,
    ),
    "payments": _build_table_schema(
        id=_BIGINT,
        consultation_id=_BIGINT,
        price=_MONEY,
        payment_type=_TEXT,
        bank=_TEXT,
        payment_link=_TEXT,
        status=_TEXT,
    ),
    "ratings": _build_table_schema(
        id=_BIGINT, user_id=_BIGINT, doctor_id=_BIGINT, rate=_BIGINT, message=_TEXT
    ),
    "engagements": _build_table_schema(
        content_id=_BIGINT, kind=_TEXT, activity=_TEXT, user_id=_BIGINT
    ),
}

Conversions = Mapping[str, tuple[type[DataType], ...]]

# Additional source types accepted for columns that the jobs cast or sum.
CONVERTED_COLUMNS: Conversions = {
    "consultations.complaint_id": (NumericType, StringType),
    "moods.date": (DateType, TimestampNTZType, TimestampType),
    "ratings.rate": (NumericType,),
    "users.points": (NumericType,),
    "doctors.experience": (NumericType, StringType),
}


class SchemaError(ValueError):
    """Raised when a source is missing tables or columns, or has incompatible column types."""

    def __init__(self, problems: list[str]):
        super().__init__(
            "The source does not match its schemas:\n- " + "\n- ".join(problems)
        )
        self.problems = problems


def validate_schemas(
    tables: Mapping[str, DataFrame],
    expected_schemas: Mapping[str, StructType] = SCHEMAS,
    conversions: Conversions = CONVERTED_COLUMNS,
) -> None:
    """Raise a single `SchemaError` listing all mismatches. Extra tables and columns are allowed."""
    errors = list(_find_schema_errors(tables, expected_schemas, conversions))
    if errors:
        raise SchemaError(errors)


def _find_schema_errors(
    tables: Mapping[str, DataFrame],
    expected_schemas: Mapping[str, StructType],
    conversions: Conversions,
) -> Iterator[str]:
    for table, schema in expected_schemas.items():
        if table not in tables:
            yield f"table {table} is missing"
            continue
        actual_types = {column.name: column.dataType for column in tables[table].schema}
        for column in schema:
            qualified_name = f"{table}.{column.name}"
            expected = column.dataType
            actual = actual_types.get(column.name)
            if actual is None:
                yield f"column {qualified_name} is missing"
            elif not (
                _is_compatible_type(actual, expected)
                or isinstance(actual, conversions.get(qualified_name, ()))
            ):
                yield f"column {qualified_name} is {actual.simpleString()}, not {expected.simpleString()}"


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, LongType):
        # Unsigned 64-bit ids arrive over JDBC as decimal(20,0).
        is_integral_decimal = isinstance(actual, DecimalType) and actual.scale == 0
        return isinstance(actual, IntegralType) or is_integral_decimal
    if isinstance(expected, DecimalType):
        return isinstance(actual, NumericType)
    if isinstance(expected, BooleanType):
        # MySQL has no boolean type; it stores flags as TINYINT.
        return isinstance(actual, BooleanType | IntegralType)
    # Timezone-aware timestamps are accepted; their dates depend on the session time zone.
    return actual == expected or (actual, expected) == (TimestampType(), _TIME)

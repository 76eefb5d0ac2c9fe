"""Schema definitions and validation for all input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when a table does not match its declared schema."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CLAIMS = build_schema(
    claim_id=TEXT,
    service_date=DATE,
    submit_hour=INT,
    member_id=TEXT,
    prescriber_id=TEXT,
    pharmacy_id=TEXT,
    ndc=TEXT,
    drug_name=TEXT,
    generic_name=TEXT,
    therapeutic_class=TEXT,
    dea_schedule=TEXT,
    quantity=INT,
    days_supply=INT,
    refill_number=INT,
    ingredient_cost=DOUBLE,
    dispensing_fee=DOUBLE,
    copay=DOUBLE,
    plan_paid=DOUBLE,
    total_cost=DOUBLE,
    diagnosis_code=TEXT,
    diagnosis_desc=TEXT,
    prior_auth_flag=BOOLEAN,
    claim_status=TEXT,
    is_brand=BOOLEAN,
    mme_factor=DOUBLE,
    is_anomaly=BOOLEAN,
    anomaly_type=TEXT,
)

# Label column: whether a claim is known to be fraudulent.
LABEL = "is_anomaly"

# All other claim columns require a value.
OPTIONAL_CLAIM_COLUMNS = (
    "drug_name",
    "generic_name",
    "therapeutic_class",
    "dea_schedule",
    "copay",
    "diagnosis_code",
    "diagnosis_desc",
    "prior_auth_flag",
    "anomaly_type",
)

CLAIM_FEED = build_schema(
    line_id=LONG, file_name=TEXT, received_at=TIMESTAMP, raw_line=TEXT
)

PHARMACIES = build_schema(
    pharmacy_id=TEXT,
    pharmacy_name=TEXT,
    npi=TEXT,
    pharmacy_type=TEXT,
    address=TEXT,
    city=TEXT,
    state=TEXT,
    zip_code=TEXT,
    chain_flag=BOOLEAN,
    chain_name=TEXT,
)

PRESCRIBERS = build_schema(
    prescriber_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    full_name=TEXT,
    npi=TEXT,
    dea_number=TEXT,
    specialty=TEXT,
    state=TEXT,
    practice_type=TEXT,
)

MEMBERS = build_schema(
    member_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    age=INT,
    gender=TEXT,
    state=TEXT,
    plan_type=TEXT,
    chronic_conditions=TEXT,
    num_conditions=INT,
)

DRUGS = build_schema(
    ndc=TEXT,
    drug_name=TEXT,
    generic_name=TEXT,
    therapeutic_class=TEXT,
    gpi_code=TEXT,
    dea_schedule=TEXT,
    awp=DOUBLE,
    typical_quantity=INT,
    typical_days_supply=INT,
    route=TEXT,
    is_brand=BOOLEAN,
    mme_factor=DOUBLE,
)

CLAIM_HISTORY = build_schema(
    claim_id=TEXT,
    service_date=DATE,
    member_id=TEXT,
    prescriber_id=TEXT,
    pharmacy_id=TEXT,
    ndc=TEXT,
    drug_name=TEXT,
    therapeutic_class=TEXT,
    quantity=INT,
    days_supply=INT,
    total_cost=DOUBLE,
    is_anomaly=BOOLEAN,
    anomaly_type=TEXT,
    if_anomaly_score=DOUBLE,
    if_prediction=INT,
    xgb_probability=DOUBLE,
    rule_flags_count=INT,
)

CONTRIBUTIONS = build_schema(
    claim_id=TEXT,
    feature=TEXT,
    raw_value=DOUBLE,
    contribution=DOUBLE,
    base_value=DOUBLE,
)

MODEL_NODES = build_schema(
    node_id=LONG,
    model_name=TEXT,
    tree_id=LONG,
    node_depth=INT,
    is_leaf=BOOLEAN,
    feature=TEXT,
    threshold=DOUBLE,
    left_id=LONG,
    right_id=LONG,
    leaf_value=DOUBLE,
    cover=LONG,
)

TABLES = {
    "claims": CLAIMS,
    "claim_feed": CLAIM_FEED,
    "pharmacies": PHARMACIES,
    "prescribers": PRESCRIBERS,
    "members": MEMBERS,
    "drug_reference": DRUGS,
    "class_diagnosis": build_schema(therapeutic_class=TEXT, diagnosis_code=TEXT),
    "condition_class": build_schema(condition_name=TEXT, therapeutic_class=TEXT),
    "specialty_class": build_schema(specialty=TEXT, therapeutic_class=TEXT),
    "claim_history": CLAIM_HISTORY,
    "contributions": CONTRIBUTIONS,
    "model_nodes": MODEL_NODES,
}


def validate_schema(
    actual: StructType, expected: StructType, source: str, *, allow_extra: bool = False
) -> None:
    """Raise a ``SchemaError`` that lists every missing, mistyped or unexpected column of ``source``."""
    actual_types = {field.name: field.dataType for field in actual}
    errors = [
        f"missing column {field.name}"
        for field in expected
        if field.name not in actual_types
    ]
    errors += [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in expected
        if actual_types.get(field.name, field.dataType) != field.dataType
    ]
    if not allow_extra:
        errors += [
            f"unexpected column {name}"
            for name in actual_types
            if name not in expected.names
        ]
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")

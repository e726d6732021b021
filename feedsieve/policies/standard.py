"""The policy record schema and the standard validation checks applied to every feed."""

from collections.abc import Iterable

from feedsieve.operators.validation import Validations, Validator, validations_for

FIELD_TYPES = {
    "policy_number": "string",
    "plate_number": "string",
    "driver_age": "bigint",
    "vehicle_make": "string",
    "vehicle_year": "bigint",
    "price": "double",
    "coverage_type": "string",
    "variant": "string",
    "deductible": "bigint",
    "policy_start_date": "string",
    "policy_end_date": "string",
}
FIELDS = tuple(FIELD_TYPES)
TYPED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
)
TEXT_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)

# The 25 standard checks, in the order in which failures are reported.
RULES_BY_FIELD = {
    "policy_number": ("notNull", "notEmpty"),
    "plate_number": ("notEmpty", "validPlate"),
    "driver_age": ("notNull", "positive", "minAge18", "maxAge100"),
    "vehicle_make": ("notNull", "validMake"),
    "vehicle_year": ("notNull", "validYear"),
    "price": ("notNull", "validPrice"),
    "coverage_type": ("notNull", "validCoverage"),
    "variant": ("notNull", "validVariant"),
    "deductible": ("notNull", "validDeductible"),
    "policy_start_date": ("notNull", "validDateFormat", "startBeforeEnd"),
    "policy_end_date": ("notNull", "validDateFormat"),
}
STANDARD_VALIDATIONS = validations_for(RULES_BY_FIELD)
STANDARD_VALIDATOR = Validator(STANDARD_VALIDATIONS)

#: Sort key for recency: the record with the greater values is the later one.
RECENCY_COLUMNS = ("received_at", "record_id")
#: Placeholder that senders use for a vehicle that has no plate yet.
PLACEHOLDER_PLATE = "XX-000"


def standard_checks_on(fields: Iterable[str]) -> Validations:
    """Return the standard checks for the given fields."""
    return validations_for({field: RULES_BY_FIELD[field] for field in fields})


def standard_checks_without(excluded_keys: Iterable[str]) -> Validations:
    """Return the standard checks, excluding the given ``field.rule`` keys."""
    excluded_keys = set(excluded_keys)
    if unknown_keys := excluded_keys - set(STANDARD_VALIDATOR.keys):
        raise ValueError(
            f"Not among the standard checks: {', '.join(sorted(unknown_keys))}"
        )
    return validations_for(
        {
            field: [rule for rule in rules if f"{field}.{rule}" not in excluded_keys]
            for field, rules in RULES_BY_FIELD.items()
        }
    )

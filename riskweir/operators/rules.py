"""Default scoring rules, and parsing and validation of JSON rule documents."""

import json
from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweir.functions.strict_json import (
    with_optimization_barrier,
    json_kind,
    preserve_quotes_sql,
    quoted_key_schema,
    unquoted,
    with_json_object,
)
from riskweir.sources import files

_THRESHOLD_KEYS = (
    "high_value_threshold_gbp",
    "sar_score_threshold",
    "edd_score_threshold",
)
_LIST_KEYS = ("high_risk_merchant_categories", "high_risk_countries")
_TOP_LEVEL_KEYS = (*_THRESHOLD_KEYS, *_LIST_KEYS, "weights")


class InvalidRulesError(ValueError):
    """Raised when a rules document fails validation and must not be used for scoring."""


@dataclass(frozen=True)
class RiskRules:
    """Risk scoring thresholds, weights and lists, named after the rules file keys. Defaults are the standard rules.

    ``velocity_weight`` applies to the round-amount factor, or to the velocity factor when that replaces it.
    """

    high_value_threshold_gbp: float = 5000.0
    sar_score_threshold: float = 0.6
    edd_score_threshold: float = 0.4
    high_value_weight: float = 0.35
    international_weight: float = 0.20
    high_risk_category_weight: float = 0.20
    geo_mismatch_weight: float = 0.10
    velocity_weight: float = 0.15
    # Merchant categories and country codes that count as high risk for money laundering.
    high_risk_merchant_categories: tuple[str, ...] = (
        "CRYPTO",
        "GAMBLING",
        "MONEY_TRANSFER",
        "WIRE_TRANSFER",
        "PREPAID_CARDS",
        "FOREIGN_EXCHANGE",
        "JEWELLERY",
    )
    high_risk_countries: tuple[str, ...] = (
        "KP",
        "IR",
        "MM",
        "BY",
        "RU",
        "SY",
        "CU",
        "VE",
        "YE",
        "LY",
        "SO",
        "SD",
    )

    @classmethod
    def from_row(cls, row: Row) -> "RiskRules":
        return cls(
            **{
                name: tuple(value) if name in _LIST_KEYS else value
                for name, value in row.asDict().items()
            }
        )

    def as_column(self) -> Column:
        """Return the rules as a struct that Catalyst constant-folds into the scoring expressions."""
        values = asdict(self)
        schema = ", ".join(
            f"{name} {'array<string>' if name in _LIST_KEYS else 'double'}"
            for name in values
        )
        return F.from_json(F.lit(json.dumps(values)), schema)


STANDARD_RULES = RiskRules()
HIGH_VALUE_GBP = STANDARD_RULES.high_value_threshold_gbp
WEIGHT_FIELDS = tuple(
    field.name for field in fields(RiskRules) if field.name.endswith("_weight")
)


def validate_rule_sets(documents: DataFrame) -> DataFrame:
    """Validate each ``rules_json``, adding a ``status`` and, where the status is OK, a parsed ``rules`` struct.

    The error statuses, in order of precedence, are NOT_JSON, MISSING_KEY, UNKNOWN_KEY and BAD_VALUE. No defaults
    are applied: a misplaced or misspelt weight invalidates the document.
    """
    document = F.col("_document")
    weights = F.col("_weights")
    numbers = {name: document[f'"{name}"'] for name in _THRESHOLD_KEYS} | {
        name: weights[f'"{name}"'] for name in WEIGHT_FIELDS
    }
    lists = {
        name: _parse_nested_json(document[f'"{name}"'], "array", "array<string>")
        for name in _LIST_KEYS
    }
    values = {name: value.try_cast("double") for name, value in numbers.items()}
    values |= {name: F.transform(entries, unquoted) for name, entries in lists.items()}
    required = F.array(
        *numbers.values(), *(document[f'"{name}"'] for name in _LIST_KEYS)
    )
    weight_names = F.array_distinct(F.json_object_keys(document['"weights"']))
    is_valid = (
        F.forall(F.array(*numbers.values()), _is_non_negative_number)
        & F.forall(F.array(*lists.values()), _is_list_of_strings)
        & (values["edd_score_threshold"] <= values["sar_score_threshold"])
    )
    status = (
        F.when(document.isNull(), "NOT_JSON")
        .when(F.exists(required, F.isnull), "MISSING_KEY")
        .when(F.size(weight_names) > len(WEIGHT_FIELDS), "UNKNOWN_KEY")
        .when(is_valid, "OK")
        .otherwise("BAD_VALUE")
    )
    rules = F.when(
        F.col("status") == "OK",
        F.struct(*(value.alias(name) for name, value in values.items())),
    )
    validated = (
        with_json_object(
            documents,
            preserve_quotes_sql("rules_json"),
            quoted_key_schema(_TOP_LEVEL_KEYS),
            "_document",
        )
        .withColumn(
            "_weights",
            _parse_nested_json(
                document['"weights"'], "object", quoted_key_schema(WEIGHT_FIELDS)
            ),
        )
        .withColumn("status", status)
        .select(*documents.columns, "status", rules.alias("rules"))
    )
    return with_optimization_barrier(validated, ["status", "rules"])


def build_rule_set_report(rule_sets: DataFrame) -> DataFrame:
    """Return each rule set's validation status, plus the thresholds and sum of weights for valid rule sets."""
    weight_sum = " + ".join(f"rules.{name}" for name in WEIGHT_FIELDS)
    return validate_rule_sets(rule_sets).selectExpr(
        "rule_set_id",
        "status",
        *(f"rules.{name}" for name in _THRESHOLD_KEYS),
        f"{weight_sum} AS weight_sum",
    )


def load_rules(spark: SparkSession, path: str | None = None) -> RiskRules:
    """Load rules from a JSON file, or the standard rules if ``path`` is None. Raise if the file is missing or invalid."""
    return (
        STANDARD_RULES
        if path is None
        else parse_rules(spark, files.read_text(spark, path), path)
    )


def parse_rules(
    spark: SparkSession, rules_json: str, source: str = "rules document"
) -> RiskRules:
    """Parse rules from a JSON string. If invalid, raise ``InvalidRulesError`` with the ``source`` and first error."""
    result = validate_rule_sets(
        spark.range(1).select(F.lit(rules_json).alias("rules_json"))
    ).first()
    if result.status != "OK":
        raise InvalidRulesError(f"{source}: {result.status}")
    return RiskRules.from_row(result.rules)


def get_latest_valid_rules_json(rule_sets: DataFrame) -> str | None:
    """Return the JSON of the valid rule set with the latest ``valid_from``, or None. Undated drafts are ignored."""
    valid_rule_sets = validate_rule_sets(
        rule_sets.filter("valid_from IS NOT NULL")
    ).filter("status = 'OK'")
    return valid_rule_sets.agg(
        F.max_by("rules_json", F.struct("valid_from", "rule_set_id"))
    ).first()[0]


def _parse_nested_json(
    text: Column, expected_type: str, schema: StructType | str
) -> Column:
    return F.when(json_kind(text) == expected_type, F.from_json(text, schema))


def _is_non_negative_number(value: Column) -> Column:
    return (json_kind(value) == "number") & (value.try_cast("double") >= 0)


def _is_list_of_strings(entries: Column) -> Column:
    return F.forall(entries, lambda entry: json_kind(entry) == "string")

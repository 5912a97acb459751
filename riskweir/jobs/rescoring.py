"""Rescoring of historical data with new risk rules."""

from pyspark.sql import functions as F

from riskweir.jobs.gold import run_gold
from riskweir.operators.rules import RiskRules, parse_rules
from riskweir.operators.scoring import score_events
from riskweir.schemas import RISK_RESULT_FIELDS
from riskweir.sources.lake import Lake
from riskweir.sources.table import PART, Table


def rescore_history(lake: Lake, rules_json: str) -> dict[str, int]:
    """Rescore all of silver using a JSON rules document, update the KPIs and queue newly suspicious payments.

    An invalid document is rejected before any write. Existing cases are unchanged, even if the new rules would not
    flag them. No risk factor uses an identifier, so the salt is not needed. Each table is updated atomically, and
    gold checkpoints the last processed silver version, so a failed run can be completed by retrying it.
    """
    rescored_count = rescore_silver(lake.silver, parse_rules(lake.spark, rules_json))
    # New rules affect nearly every hour, so a full rebuild is cheaper than change detection.
    return {"rescored": rescored_count} | run_gold(lake, rebuild=rescored_count > 0)


def rescore_silver(silver: Table, rules: RiskRules) -> int:
    """Rewrite the parts in which a risk score or label changes; return the number of changed rows."""
    snapshot = silver.version()
    risk_result = F.struct(*RISK_RESULT_FIELDS)
    if not snapshot.parts:
        return 0
    existing = silver.scan(snapshot.schema, snapshot.parts, with_part=True).withColumn(
        "_before", risk_result
    )
    changed = score_events(existing, rules).filter(
        ~risk_result.eqNullSafe(F.col("_before"))
    )
    # Safe to collect: there is at most one row per part listed in the version file.
    changes_by_part = dict(changed.groupBy(PART).count().collect())
    if changes_by_part:
        load = silver.write(
            score_events(silver.scan(snapshot.schema, changes_by_part), rules).select(
                *snapshot.schema.names
            )
        )
        silver.publish([load], dropping=changes_by_part)
    return sum(changes_by_part.values())

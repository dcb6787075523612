"""Build and persist the campaign register of mass-filed narratives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plaintscope.domain import RESPONSE_CODES, ResponseCode
from plaintscope.operators import campaigns
from plaintscope.plans.workspace import Workspace
from plaintscope.sources.scratch import Scratch


def build_register(
    workspace: Workspace, response_codes: Sequence[ResponseCode] = RESPONSE_CODES
) -> DataFrame:
    """Overwrite the register from the stored fact and narrative tables, and return the written table."""
    facts = workspace.facts.read()
    narratives = workspace.narratives.read()
    with Scratch(workspace.spark, "campaigns") as scratch:
        # Materialize the metrics so the planner knows their size. If they can be broadcast, no text is shuffled.
        metrics = scratch.materialize(
            campaigns.compute_campaign_metrics(narratives, facts, response_codes)
        )
        workspace.campaigns.write(campaigns.with_narrative_text(metrics, narratives))
    return workspace.campaigns.read()

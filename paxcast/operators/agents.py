"""Travel-agent attributes and per-agent reports.

The agent master is a dimension that does not grow with booking volume,
so it is broadcast after a size check; repeated agent rows are exact
copies and are dropped first, so the join never multiplies bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxcast.operators.joins import broadcast_if_small

UNKNOWN = "UNKNOWN"


def distinct_agents(agents: DataFrame) -> DataFrame:
    return agents.select(F.col("INC_AGENT_CODE").alias("_agent"), "AGENT_TYPE",
                         "AGENT_CATEGORY").dropDuplicates(["_agent"]).where(F.col("_agent").isNotNull())


def enrich_with_agents(bookings: DataFrame, agents: DataFrame,
                       agent_col: str = "inc_agent_no") -> DataFrame:
    """Add AGENT_TYPE ('UNKNOWN' when unmatched or NULL) and AGENT_CATEGORY."""
    dim = broadcast_if_small(distinct_agents(agents))
    joined = bookings.join(dim, F.col(agent_col) == F.col("_agent"), "left").drop("_agent")
    return joined.withColumn("AGENT_TYPE", F.coalesce(F.col("AGENT_TYPE"), F.lit(UNKNOWN)))


def agent_scorecard(bookings: DataFrame, agents: DataFrame) -> DataFrame:
    """Per non-NULL agent: bookings, passengers, flown rate, evidence share, type.

    ``bookings`` needs FLOWN_STATUS and the boolean ``has_evidence``.
    Aggregated first (map-side combine), then the small result is joined
    with the agent dimension.
    """
    per_agent = (bookings.where(F.col("inc_agent_no").isNotNull()).groupBy("inc_agent_no")
                 .agg(F.count(F.lit(1)).alias("bookings"),
                      F.sum("PAX").cast("bigint").alias("pax"),
                      F.avg("FLOWN_STATUS").alias("flown_rate"),
                      F.avg(F.col("has_evidence").cast("int")).alias("evidence_share")))
    enriched = enrich_with_agents(per_agent, agents)
    return enriched.select("inc_agent_no", "AGENT_TYPE", "bookings", "pax", "flown_rate", "evidence_share")

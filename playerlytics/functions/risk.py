"""Risk bands and the retention playbook."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_CUTS = (0.3, 0.5, 0.7)
# The stricter cut points some deployments use for the same bands.
PRESET_CUTS = (0.3, 0.6, 0.8)

# Retention actions per risk level, in the order they are offered.
PLAYBOOK = {
    "low": ["Keep regular rewards", "Announce new content"],
    "medium": ["Raise login rewards", "Send tailored event alerts", "Suggest daily missions"],
    "high": ["Give a comeback reward", "Send a tailored notification", "Send guild alerts"],
    "critical": [
        "Urgent comeback reward after 7 idle days",
        "Personal coupon",
        "Prompt social features",
        "VIP support",
    ],
}


def risk_band(p: str | Column = "churn_probability", cuts=DEFAULT_CUTS) -> Column:
    p = F.col(p) if isinstance(p, str) else p
    low, mid, high = cuts
    return (
        F.when(p < F.lit(float(low)), "low")
        .when(p < F.lit(float(mid)), "medium")
        .when(p < F.lit(float(high)), "high")
        .when(p.isNotNull(), "critical")
    )


def playbook_actions(level: str | Column = "risk_level") -> Column:
    """The playbook's actions for a risk level as a literal map lookup; other levels get an empty list."""
    level = F.col(level) if isinstance(level, str) else level
    mapping = F.create_map(
        *[x for k, v in PLAYBOOK.items() for x in (F.lit(k), F.array(*[F.lit(a) for a in v]))]
    )
    return F.coalesce(mapping[level], F.array().cast(T.ArrayType(T.StringType())))

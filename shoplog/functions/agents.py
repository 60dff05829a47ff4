"""Browser classification of raw user-agent strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's browser rules, in the order they are tried: the first substring
# found (case-sensitive) names the browser; nothing found gives 'Unknown'.
BROWSER_RULES = [
    ("Chrome", ["Chrome"]),
    ("Firefox", ["Firefox"]),
    ("Safari", ["Safari"]),
    ("Internet Explorer", ["MSIE", "Trident"]),
]
UNKNOWN_BROWSER = "Unknown"


def browser_family(user_agent: Column) -> Column:
    """Browser name of a user-agent string; NULL and '' give 'Unknown'."""
    expr = None
    for name, needles in BROWSER_RULES:
        cond = None
        for needle in needles:
            c = user_agent.contains(needle)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.coalesce(expr.otherwise(F.lit(UNKNOWN_BROWSER)), F.lit(UNKNOWN_BROWSER))

"""reelhouse: warehouse jobs for subscription video services, written on Spark DataFrames.

Raw daily exports (viewing sessions, player logs, nested catalogues, households,
subscriptions, payments, devices) become warehouse facts, lifecycle events,
quality reports and analytics.  Every job is a plain function over DataFrames;
Catalyst plans the work, so the same code runs on a laptop and on a cluster.
"""

from reelhouse.settings import Settings

__all__ = ["Settings"]

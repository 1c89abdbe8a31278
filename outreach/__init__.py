"""Sales-outreach analytics on Spark.

From rep rosters, hospital assignments, plan purchases, chats and meeting requests, build the
master tables, find recent buyers whose engagement has stalled, leave out anyone contacted
recently, classify each remaining opportunity and suggest the hospitals to approach next.
"""

__version__ = "0.1.0"

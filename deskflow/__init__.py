"""deskflow: service-time analytics for help-desk conversations on Spark.

Loads account, agent, conversation and event tables, stages and deduplicates them,
rebuilds each conversation's journey as state intervals, and derives queue, AI,
human, resolution and escalation times with rollups, report tables and
data-quality checks. Every operator is a DataFrame transformation made of built-in
Spark functions.
"""

__version__ = "0.1.0"

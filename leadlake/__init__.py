"""Intake, attribution, settings, numbering and event jobs for a lead-intake site, on Spark.

Every job is a DataFrame plan: raw tables (or streams) in, tables out. Column rules live in
``leadlake.functions``, reusable DataFrame operators in ``leadlake.operators``, readers and
batch-committed folder tables in ``leadlake.sources``, whole jobs in ``leadlake.plans`` and
their continuous forms in ``leadlake.streaming``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

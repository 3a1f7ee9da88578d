"""reelstack: bronze, silver and gold data jobs for a video-subscription service, on Spark.

The package loads raw CSV drops of users, titles, subscriptions, payments and viewing logs
into typed bronze tables, cleans them into silver tables while recording data-quality
violations in an append-only audit table, and builds gold aggregates, control totals and
analytics over them. Every job is a plain DataFrame transformation; only the functions in
``reelstack.plans`` and ``reelstack.sources`` touch storage.
"""

__all__ = ["session"]

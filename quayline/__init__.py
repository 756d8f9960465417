"""quayline: configuration-driven data integration and reconciliation on Spark.

Batches move from landed files, relational tables and paged APIs through raw,
enriched and model layers; nested CRM records are flattened into typed rows;
two sales systems are reconciled and every difference is explained.  Every
job is a DataFrame plan, so Catalyst prunes, pushes down and plans the
shuffles, and the work scales with the cluster rather than the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

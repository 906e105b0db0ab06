"""Innstar: dimensional data warehousing on PySpark, with a hotel data model.

Source feeds are validated and staged, merged into dimensions and facts, and aggregated into marts.
See the README for an overview; ``innstar.plans.end_to_end.load_and_publish`` runs the pipeline.
"""

__version__ = "0.1.0"

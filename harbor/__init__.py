"""harbor: Spark jobs for retail analytics.

Warehouse loads (staging to core with upserts, star schema, type-2 customer
history), customer lifetime models, vector retrieval and ranking, per-city
GMV forecasting and request scoring, review text features and classifiers,
and song clustering with similarity recommendations.  Every operator takes
and returns DataFrames; the jobs in ``harbor.plans`` read the raw tables
from a folder and compose the operators.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

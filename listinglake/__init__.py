"""Spark-native analytics for Vietnamese property listings.

Raw JSON listings arrive as documents or topic messages, land in a bronze
table with their lineage, are parsed into typed and quality-scored silver
rows, and feed the gold layer: listing features, market summaries, monthly
price trends, a distributed price model and per-city outlier alerts.

Every operator is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function built from Spark SQL functions, so Catalyst plans, prunes and
pushes down the work; only ``sources``, ``streaming`` and ``plans`` touch
storage.
"""

__version__ = "0.1.0"

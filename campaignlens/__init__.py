"""campaignlens: consumer KPI and campaign funnel analytics on Spark.

The package turns raw KPI reports and campaign event feeds into segment
statistics and per-campaign funnels.  Every transform is a plain function over
DataFrames built from Spark's own expressions, so Catalyst can push filters into
the scans, prune columns and keep the work inside whole-stage code generation.

Sub-packages:

* ``functions`` - column expressions (line cutting, number and time parsing, labels)
* ``sources``   - readers and writers for text lines, KPI and event feeds, reports
* ``operators`` - filters, flags, joins and aggregations over whole tables
* ``plans``     - the reports and jobs built from them
* ``streaming`` - Structured Streaming versions of the funnel, ingest and statistics
"""

from campaignlens.schemas import FUNNEL_CODES, TIMESTAMP_FORMAT

__all__ = ["FUNNEL_CODES", "TIMESTAMP_FORMAT"]

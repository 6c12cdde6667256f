"""Statistical and machine learning models.

Data that grows with business volume is aggregated in Spark. Driver-side computation is limited to
aggregates whose size is bounded by the date range or the number of channels.
"""

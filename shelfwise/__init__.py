"""shelfwise: inventory analytics and replenishment planning on Apache Spark.

Stock counts and deliveries exported as workbooks become a daily ledger per
SKU with sales inferred from stock movement; from it come rule-based and
forecast-based reorder advice and the reports a planner needs.  See
``shelfwise.plans.jobs`` for the runnable jobs.
"""

__version__ = "0.1.0"

"""churnlens: seller churn analytics on Spark.

From marketplace orders, order lines, sellers and products the library computes
per-seller features as of any reference date, labels the sellers who then stop
selling, stacks monthly snapshots into a training panel, fits and evaluates a
decision tree with MLlib, and scores active sellers with their probability of
leaving. It also keeps order status current from a feed of status changes, in
batch and as a Structured Streaming job.

Every job is a lazy DataFrame plan; nothing from the tables is collected to the
Spark driver.
"""

__version__ = "0.1.0"

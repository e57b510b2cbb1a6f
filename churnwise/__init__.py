"""churnwise: churn analytics for subscription activity logs on Apache Spark.

Cleans a raw action log, rolls it up into session and account features, labels
the sessions that lead up to a cancellation, builds reproducible user-grouped
splits and folds, trains and tunes MLlib classifiers, and turns churn scores
into ROC curves, recall-targeted thresholds and the value of retention offers.
Importing the package starts nothing; every job takes a SparkSession.
"""

__version__ = "0.1.0"

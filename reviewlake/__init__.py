"""reviewlake: a Spark-native product-review lakehouse and sentiment model sweep.

Delivered tab-separated review files are refined through bronze, silver and gold
Parquet layers with data-quality metrics at every step, and the gold layer feeds a
distributed TF-IDF featuriser and a sweep of one-vs-rest logistic regression,
linear SVM and multinomial naive Bayes classifiers.  Everything is expressed with
DataFrames, Spark SQL functions, Spark ML and Structured Streaming.

Importing the package does no work; every job is a function that takes a session.
"""

__version__ = "0.1.0"

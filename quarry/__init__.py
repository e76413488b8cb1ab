"""quarry: table preparation, time-series features, ML pipelines and document
retrieval as Spark DataFrame jobs.

Every public function takes and returns DataFrames (or fitted ``pyspark.ml``
stages).  Only bounded results -- fitted statistics, vocabularies, metrics and
model parameters -- are brought to the Spark driver process.
"""

__version__ = "0.1.0"

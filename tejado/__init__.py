"""tejado: real-estate listing and community analytics on Apache Spark.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own column expressions, so Catalyst plans it and whole-stage code
generation runs it.  Input and output stay at the edges (``tejado.sources``),
jobs that wire tables to operators live in ``tejado.plans``, and the
incremental jobs live in ``tejado.streaming``.
"""

__version__ = "0.1.0"

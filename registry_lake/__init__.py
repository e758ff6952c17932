"""A medallion (bronze, silver, gold) data lake for a national company registry, built on PySpark.

``loading`` processes zipped extracts of companies and their partners through the three layers. The other
packages audit, maintain and analyse those layers. Each has a ``queries`` module whose functions take a
SparkSession and a directory of Parquet tables, and return a DataFrame.
"""

__version__ = "0.1.0"

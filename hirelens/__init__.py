"""hirelens: job-posting analytics on Spark.

Reads a store of job postings and their skill mentions, cleans and enriches
posting text, ingests scraped batches (in batch or as a stream), and answers
questions about skill demand, skill pairs, pay, employers, cities and weekly
trends.  Every operator is a DataFrame-in, DataFrame-out function built from
Spark SQL expressions, so the same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""forgemetrics: Spark-native analytics over source-repository activity.

The library turns landed API pages about repositories, contributors, commits,
pull requests and issues into keyed base tables, keeps those tables current in
batch or with Structured Streaming, and computes the summary marts, dashboard
queries, trend analytics and a random-forest star model on top of them.

Every operator is a function from DataFrames to a DataFrame; nothing collects
rows to the driver. Jobs that write (``sources``, ``plans``, ``streaming``)
take their locations as arguments.
"""

__version__ = "0.1.0"

"""herdmatch: match livestock breeds to places with Spark.

From tables of climate readings, site attributes and breed traits the package
builds and labels every site-breed pair, prepares and rebalances features,
trains and evaluates a three-class boosted-tree model, groups sites into
climate zones and ranks breeds for stored sites or for tables of typed-in
what-if scenarios. Every step is a DataFrame-in, DataFrame-out operator so the
work stays inside Spark's optimiser and scales with the cluster.
"""

__version__ = "0.1.0"

"""marketlens: Spark-native analytics over crypto and DeFi market snapshots.

Landed API responses (protocol lists, TVL histories, price charts, coin
market lists and global market documents) become typed history tables,
segment leaderboards, segment totals, rank movements and return
correlations. Every operator is a plain ``DataFrame -> DataFrame``
function that runs over any number of snapshots at once; jobs in
``marketlens.plans`` compose them over a folder of landed tables, and
``marketlens.streaming`` keeps the same tables current incrementally.
"""

__version__ = "0.1.0"

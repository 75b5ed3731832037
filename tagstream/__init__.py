"""tagstream: Spark-native analytics for streams and archives of short social messages.

The library counts words, hashtags and mentions per time window, keeps running
totals and leaderboards that survive restarts, summarises who takes part in each
tweet hashtag, audits the raw topic archives, and fits and samples word-chain
text models.  Every job is a DataFrame plan, so the same code serves batch
tables and Structured Streaming input from Kafka or from files.
"""

__version__ = "0.1.0"

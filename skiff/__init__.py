"""skiff: PySpark jobs for flight delay reports, story part-of-speech profiles,
Bloom-filter chat moderation, HyperLogLog unique-sender counts and windowed
price signals, in batch and Structured Streaming.

Every job is a DataFrame-to-DataFrame transform over tables Spark reads in
parallel; nothing is collected to the driver except bounded, size-checked
lookups (a 1,000-bit filter, a word list below a row limit).
"""

__all__ = ["functions", "operators", "plans", "session", "sources", "streaming"]

"""ironledger: strength-training exports turned into typed tables and analytics on Spark.

Raw app exports (multi-section CSV files, or their sections already landed as
string tables) are cleansed into ten typed tables keyed by athlete, merged
idempotently behind quality gates, and queried with lazy DataFrame functions
for volume, progression, personal records, bodyweight-relative strength,
strength curves and weekly streaks.
"""

__version__ = "0.1.0"

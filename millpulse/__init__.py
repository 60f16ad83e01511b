"""millpulse: fleet analytics for factory equipment on Apache Spark.

Every public function takes and returns Spark DataFrames (or writes tables with
Spark), so the same code runs on a laptop session and on a cluster. Operators
never collect fact tables, never read the clock and never create a session.
"""

__version__ = "0.1.0"

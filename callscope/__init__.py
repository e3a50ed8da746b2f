"""callscope: call-level recommendation analytics on Apache Spark.

The library turns raw call-centre event tables (pitches, model ranking
outputs, screen views, orders, points, agent reports) into one wide
call-level table, and offers DataFrame operators that report on it:
mixes over time, pre/post comparisons, week-to-date against a pooled
four-week baseline, quantile buckets, confusion matrices, agent
scorecards, profiles and parameterised SQL.

Every operator takes and returns Spark DataFrames and stays distributed.
"""

from callscope.params import BuildParams

__all__ = ["BuildParams"]

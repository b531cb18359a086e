"""Clinical and claims data harmonization on Spark.

Raw, versioned health-record extracts become canonical tables; codes, lab
values and units are normalized; analytics marts and masked release extracts
are derived; and builds are profiled and reconciled.  Every job is a plain
DataFrame transformation that Spark plans and distributes.
"""

__all__ = ["sources", "operators", "functions", "plans", "streaming"]

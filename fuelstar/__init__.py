"""fuelstar: a PySpark engine that turns raw energy time-series feeds into a keyed star schema.

It reads landed JSON series extracts, recorded API pages, fixed-width degree-day
reports and archive listings; validates them file by file; weights member readings
into regional weekly values; and merges everything into a versioned fact store
through constraint-checked, change-only upserts.  Every step is a DataFrame
transformation, so Catalyst plans it and the cluster runs it in parallel.
"""

__version__ = "0.1.1"

"""Road-collision analytics on Apache Spark.

The library loads the raw crash-records extract (units, persons, charges,
damages, endorsements and restrictions), removes exact repeated rows, and
answers a catalogue of questions about fatalities, injuries, hit-and-run
incidents, alcohol, speeding and insured damage.  Every job is a lazy
DataFrame plan so that Catalyst can push filters to the scan, prune columns
and choose join strategies; nothing is collected to the Spark driver.
"""

from crashframe.sources.tables import CrashTables, load_crash_tables

__all__ = ["CrashTables", "load_crash_tables"]
__version__ = "0.1.0"

"""sunmeter: photovoltaic plant telemetry analytics on Apache Spark.

Plants export spreadsheet workbooks with one sheet per equipment role
(inverters, strings, trackers).  sunmeter decodes those workbooks on the
executors, repairs their headers, parses their timestamps and reshapes every
sheet into one long table of readings, from which DataFrame operators compute
energy, rankings, availability, low-generation audits, aligned power/tracker
series and input profiles for a whole fleet of plants.

Every operator takes and returns a ``pyspark.sql.DataFrame``; nothing is
collected to the Spark driver.
"""

__version__ = "0.1.0"

"""beaconflow: web clickstream analytics on Spark.

The package turns raw beacon log lines into a day-partitioned event store,
computes daily session, user, location, event and top-product reports,
publishes them into a star schema, and keeps live traffic totals per
location from a stream.  Every job is a plain function from DataFrames (or
a folder of tables) to DataFrames; Catalyst plans the work.

Sub-packages:

* ``functions``  column expressions shared by the jobs (text, IP, calendar)
* ``sources``    readers and writers: raw logs, IP rules, the table store,
                 the topic, JDBC
* ``operators``  DataFrame -> DataFrame transformations (parse, geolocate,
                 dedup, reports, dimensions, sessionisation, sketches)
* ``plans``      end-to-end batch jobs (daily load, daily reports, backfill,
                 nightly run, star-schema export)
* ``streaming``  Structured Streaming jobs (live flow, word counts, ...)
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""fundlens: fund-holdings analytics on Spark.

Tracks how funds' portfolios change over time.  The package turns landed
holdings files into a validated daily snapshot table, keeps a securities
master and a registry of download URLs, and reports each fund's largest
day-over-day position changes.  Every step is a DataFrame transformation
that Spark plans and distributes; only scalars such as dates and maximum ids
ever reach the driver.

Layout:

* ``sources``   readers for stored tables, landed files and listing feeds
* ``functions`` column expressions (number parsing, cash test, URL parsing)
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     end-to-end jobs (report, ingest, master data, URL registry)
* ``streaming`` incremental ingest and report refresh
"""

__version__ = "0.1.0"

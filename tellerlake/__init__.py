"""tellerlake: a retail-banking warehouse and analytics library built on PySpark.

Raw bank extracts (branches, channels, holidays, customers, accounts,
transactions, fraud labels, a churn extract and a third-party transaction
feed) are typed, de-duplicated, validated and shaped into a star schema, and
the warehouse is then reported on with plain DataFrame plans that Catalyst
optimises and Spark runs in parallel.

Layout:

* ``functions``  - column expressions: strict and lenient parsing, bands, calendar parts, codes.
* ``operators``  - reusable DataFrame operators: first-row de-duplication, key and length checks,
  bounded broadcast, exact distributed median, connected components, hash sampling.
* ``sources``    - raw table access, CSV staging, versioned table store, CSV and JDBC sinks.
* ``plans``      - table builders, reports, data-quality audits, models and end-to-end jobs.
* ``streaming``  - Structured Streaming versions of the daily totals, the watchlist and the feed upsert.
"""

__version__ = "0.1.0"

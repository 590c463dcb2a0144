"""tessera: composable Spark DataFrame operators for preparing, checking and landing data.

The package is organised by what the code does:

* ``sources``    - readers for files, catalog tables, archives and databases
* ``sinks``      - writers and table loading (append, delete, upsert, partition overwrite)
* ``functions``  - column expressions (text normalisation, phone layout, UTC calendar parts)
* ``operators``  - DataFrame-to-DataFrame building blocks (cleaning, joins, aggregates,
                   nesting, quality checks, profiling, feature preparation)
* ``plans``      - complete jobs over the shop, school and city-feed tables
* ``streaming``  - Structured Streaming jobs over the city feed
* ``synthetic``  - generators of related synthetic tables, built with ``spark.range``

Every operator takes and returns DataFrames and never starts, stops or reconfigures the
session it is given.
"""

__version__ = "0.1.0"

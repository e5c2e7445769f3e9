"""logis: Spark jobs that turn raw housing and demographic open data into clean tables.

The package is organised by role:

* ``functions``  - column expressions (number parsing, codes, points, text keys, distances)
* ``operators``  - DataFrame-to-DataFrame building blocks (projections, filters, medians,
                   spatial joins, geometry, graph labelling)
* ``sources``    - scans and sinks (project tables, CSV, GeoJSON, parquet)
* ``plans``      - the landing, cleaning and analysis jobs, one module per dataset
* ``streaming``  - Structured Streaming versions of the sales jobs
* ``jobs``       - one ``(spark, source_dir)`` entry function per job
"""

__version__ = "0.1.0"

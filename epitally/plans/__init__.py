"""End-to-end queries and jobs.

Each module holds DataFrame-level query functions (typed inputs in, result
out), a ``run_<query>(spark, tables_dir)`` runner that reads the tables under
``tables_dir`` and calls it, and, where a query's result can be stated in
plain SQL, a ``<QUERY>_SQL`` constant used by the tests as an independent
reference.

* ``reports`` - totals, ranges and rates over the typed report feed.
* ``audits``  - data-quality views: copies, corrections, late reports, names.
* ``series``  - daily, weekly and monthly series, running totals, trends.
* ``feed``    - parsing and validating raw feed, population and request lines.
* ``jobs``    - the batch jobs from raw lines to one sorted tab-separated file.
* ``storage`` - date-partitioned report storage and the merged totals table.
* ``streams`` - the streaming jobs, run to completion over a table.
"""

"""starmart: a PySpark library that turns raw marketplace extracts into an analytics-ready star schema.

The package is organised by role:

* ``starmart.functions``  - Column expressions (rounding, durations, calendar labels, text normal forms).
* ``starmart.operators``  - DataFrame operators (dense surrogate keys, keep-first de-duplication,
  daily/monthly series, gap filling, integrity audits, connected components).
* ``starmart.sources``    - readers that keep source position, the rate-feed parser and CSV extracts.
* ``starmart.plans``      - the seven dimensions, three facts, reports and the warehouse refresh.
* ``starmart.streaming``  - Structured Streaming jobs over the same extracts.

Nothing runs on import; every builder returns a lazy DataFrame.
"""

__version__ = "0.1.0"

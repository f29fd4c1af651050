"""revlens: distributed analytics for product reviews and user-item ratings on Spark.

The library offers rating summaries, frequent-itemset mining (Apriori and SON),
similarity joins (exact, min-hash banding and random-hyperplane search),
neighbourhood and matrix-factorisation rating prediction, and holdout
evaluation, all as DataFrame-to-DataFrame operators.

Sub-packages:

* ``functions``  - reusable column expressions (brand validity, truncating division, ...)
* ``sources``    - declared-schema readers, sinks and batch ingestion with quarantine
* ``operators``  - the analytic operators themselves
* ``plans``      - end-to-end jobs that read a folder of tables and run one analysis
* ``streaming``  - Structured Streaming jobs that keep summaries up to date
"""

__version__ = "0.1.0"

"""coderwatch: coding-quality analytics on Spark.

Reads quarterly report exports from many coding servers ("hubs"), lands them as
typed tables and computes coder and facility metrics: precision and recall of
auto-suggested codes, code-entry methods, physician queries, hospital-acquired
conditions, severity, case mix and productivity, with peer comparisons and a
history across quarters.

Layers:
    sources    reading exports and lookups, history and CSV sinks, delivery checks
    functions  Column expressions that parse printed labels and do safe arithmetic
    operators  reusable DataFrame -> DataFrame operators with no domain knowledge
    plans      the reports, each a DataFrame -> DataFrame function
    streaming  Structured Streaming variants of the reports that ingest files as they arrive
    jobs       entry points taking (spark, data_dir) that read the tables and run a report
"""

__version__ = "0.1.0"

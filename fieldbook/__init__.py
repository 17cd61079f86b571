"""fieldbook: batch and streaming Spark jobs for three field-data workloads.

* climate   - daily weather observations to per-station temperature means,
              yearly series, storable partial sums and data-quality reports;
* link graph - wiki-style page dumps to link lists, PageRank and top-k pages;
* checklists - wide bird-checklist CSV lines to presence labels, 65 model
               features, a random forest, its validation accuracy and scores.

Every operator is a function from DataFrames to DataFrames built on Spark SQL
expressions, so Catalyst can prune columns, push filters into the scan and
plan partial aggregation.  Paths only appear in ``sources``, ``sinks`` and
``plans``.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]

"""Reusable DataFrame operators with no domain knowledge.

Every operator is written so that no group, file or key has to fit in a single
task: group statistics are aggregated (with map-side partial aggregation) and
joined back instead of computed over unbounded windows, fill-down works on
fixed-size blocks of rows, and small sides are left to adaptive execution to
broadcast once their size is measured.
"""

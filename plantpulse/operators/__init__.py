"""Reusable DataFrame operators; each takes and returns lazy DataFrames.

* ``dedupe``    -- one row per key by arrival order; flag repeats.
* ``filters``   -- positive-value and required-field filters.
* ``joins``     -- suffixed left join (with hot-key isolation), null-safe orphan detection.
* ``kpi``       -- two-level delivery KPI aggregation without distinct aggregates.
* ``quality``   -- data-quality rules and stamped PASS/FAIL reports.
* ``alerts``    -- change against the previous point of a series, drop alerts, calendar fill.
* ``sampling``  -- exact, partition-independent seeded samples and permutations.
* ``defects``   -- seeded defect injection on any table with a unique row id.
* ``merge``     -- keyed upsert keeping the last-arrived row.
* ``ordering``  -- sorting of small reports.
"""

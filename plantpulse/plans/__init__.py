"""The order/delivery reports and jobs, built from the operators.

* ``layers``         -- source, clean and prepared tables and the daily KPIs.
* ``monitoring``     -- data-quality checks and volume-drop alerts.
* ``diagnostics``    -- dedupe views, status maps, parse failures, repeats, rejects, lag, feed health.
* ``reports``        -- KPIs per plant, supplier and material; delay histogram; enrichment.
* ``defect_presets`` -- seeded samples and defect injection for the two feeds.
* ``audit``          -- do the checks count exactly what was planted?
* ``jobs``           -- report, monitoring and daily-run jobs; CSV export.
* ``incremental``    -- restartable step that maintains prepared rows and KPI days.
* ``current_state``  -- batch-wise keyed merges of the raw feeds.
* ``oracle_sql``     -- plain SQL statements of the expected results, used by the tests.
"""

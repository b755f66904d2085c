-- Reference result of target_snapshot_load, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults.
SELECT month, scope, sector, branch_id, target FROM targets

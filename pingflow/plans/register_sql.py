"""Cross-check SQL for the register queries, written independently of the DataFrame code
as a cross-check (it runs on any engine with window functions and ``IS DISTINCT FROM``).
Each constant reads a table or view named ``truck_register``."""

_HISTORY = """
WITH r AS (
  SELECT DISTINCT snapshot_id, truck_id, make, model, capacity_lbs, home_depot, region, driver
  FROM truck_register
), h AS (
  SELECT *,
         lag(snapshot_id)  OVER w AS p_snap, lag(make) OVER w AS p_make, lag(model) OVER w AS p_model,
         lag(capacity_lbs) OVER w AS p_cap, lag(home_depot) OVER w AS p_depot,
         lag(region) OVER w AS p_region, lag(driver) OVER w AS p_driver
  FROM r WINDOW w AS (PARTITION BY truck_id ORDER BY snapshot_id)
), a AS (
  SELECT *,
         CASE WHEN p_snap IS NULL THEN 'inserted'
              WHEN make IS DISTINCT FROM p_make OR model IS DISTINCT FROM p_model
                OR capacity_lbs IS DISTINCT FROM p_cap OR home_depot IS DISTINCT FROM p_depot
                OR region IS DISTINCT FROM p_region OR driver IS DISTINCT FROM p_driver THEN 'updated'
              ELSE 'unchanged' END AS action
  FROM h
), c AS (
  SELECT *,
         max(CASE WHEN action <> 'unchanged' THEN snapshot_id END)
           OVER (PARTITION BY truck_id ORDER BY snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS changed_in
  FROM a
)
"""

# The dimension after every export, with the export of each truck's last real change.
REGISTER_UPSERT_SQL = _HISTORY + """
SELECT truck_id, make, model, capacity_lbs, home_depot, region, driver, CAST(changed_in AS INT) AS changed_in
FROM c
QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY snapshot_id DESC) = 1
"""

# Per export: trucks inserted, updated, unchanged, and kept though absent.
REGISTER_UPSERT_SUMMARY_SQL = _HISTORY + """
, per AS (
  SELECT snapshot_id,
         count(*) FILTER (WHERE action = 'inserted')  AS inserted,
         count(*) FILTER (WHERE action = 'updated')   AS updated,
         count(*) FILTER (WHERE action = 'unchanged') AS unchanged
  FROM c GROUP BY snapshot_id
)
SELECT snapshot_id, inserted, updated, unchanged,
       coalesce(sum(inserted) OVER (ORDER BY snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         - updated - unchanged AS absent_kept
FROM per
"""

# Trucks listed more than once in one export, with the number of distinct versions.
REGISTER_DUPLICATE_ROWS_SQL = """
SELECT snapshot_id, truck_id, count(*) AS copies,
       count(DISTINCT (make, model, capacity_lbs, home_depot, region, driver)) AS versions
FROM truck_register
GROUP BY snapshot_id, truck_id
HAVING count(*) > 1
"""

"""pingflow: truck GPS pings from landed JSON files to clean, queryable tables on Spark.

Layers:

* bronze  -- every landed line, payload kept as text, undeclared fields set aside;
* silver  -- typed, validated pings, one row per (truck_id, event_ts), first landed wins;
* quarantine -- every distinct invalid ping per file, raw values and the rejection reason;
* gold    -- one current position per truck, enriched with the truck dimension and a
             yard geofence flag;
* dimension -- the truck register, upserted export by export (SCD type 1).

Operators are plain DataFrame functions (``pingflow.operators``), composed into batch
plans (``pingflow.plans``) and incremental Structured Streaming jobs
(``pingflow.streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

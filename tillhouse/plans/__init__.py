"""Jobs that span several layers: backfills, the end-to-end load from files to KPIs, and maintenance."""

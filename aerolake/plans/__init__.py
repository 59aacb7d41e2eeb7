"""Multi-step jobs over layered tables: storage, rebuild, backfill and merge."""

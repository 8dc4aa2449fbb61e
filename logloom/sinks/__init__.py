"""Writers for raw archives, telemetry tables and external destinations."""

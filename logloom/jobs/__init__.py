"""Batch jobs that read log lines, transform them into telemetry and write the results."""

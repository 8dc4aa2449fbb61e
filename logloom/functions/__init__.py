"""Column expressions for the text, numbers, timestamps and URLs found in logs."""

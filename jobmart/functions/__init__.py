"""Column expressions, plus a few Python helpers for logic with no built-in Spark equivalent."""

"""Store staffing capacity against budget, on Apache Spark."""

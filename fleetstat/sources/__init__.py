"""Reading raw tables, writing metric tables and the Spark catalog."""

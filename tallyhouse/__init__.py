"""Monthly health-commodity reporting on Spark: from raw responses to reports and dashboards."""

__version__ = "0.1.0"

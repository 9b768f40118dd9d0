"""Monthly panels, inflation and real interest rates for many reporting entities, on Apache Spark."""

__version__ = "0.1.0"

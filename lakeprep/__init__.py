"""PySpark jobs that turn landed files into tables ready for analysis."""

__version__ = "0.1.0"

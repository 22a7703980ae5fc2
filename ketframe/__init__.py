"""Tabular analytics for quantum-computing service data on Apache Spark."""

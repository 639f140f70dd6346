"""Learned models over incident records, trained with Spark MLlib."""

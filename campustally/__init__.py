"""Spark analytics for the text files, web logs and exam results of an online school."""

__version__ = "0.1.0"

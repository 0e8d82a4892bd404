"""Close-approach analytics for objects in Earth orbit, built on PySpark."""

__version__ = "0.1.0"

"""Score tables and streams of wine-quality records with models replaced while jobs run.

Subpackages: ``functions`` (per-message helpers run inside Arrow batches),
``sources`` (topics, landing files, message codecs), ``operators`` (registry,
as-of join, multi-model scoring), ``plans`` (batch jobs over a tables folder)
and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"

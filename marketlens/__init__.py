"""marketlens: Spark jobs that turn stored news pages and language-model answers into
market-insight tables (a typed article table plus one bridge table per multi-valued field)."""

__version__ = "0.1.0"

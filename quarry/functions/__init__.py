"""Column-level functions: parsers, tokenizers and converters built from Spark built-ins."""

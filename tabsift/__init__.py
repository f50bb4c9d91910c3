"""tabsift: column profiling and set analytics as Spark DataFrame jobs.

The package finds inclusion dependencies (foreign-key candidates) across
collections of tables, audits hashed low-entropy credentials by joining them
to generated candidate tables, keeps 64-bit-word bitmap indexes and Bloom
filters as ordinary tables, and splits and reassembles large binary payloads.

Layout:
    sources/    readers that turn raw inputs (Parquet tables, delimited text
                held in a table or in files, credential dump lines) into
                typed DataFrames
    functions/  Column-expression helpers (text forms, bit arithmetic, hashing)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs over a folder of input tables
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["session"]
